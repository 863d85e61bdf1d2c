"""Date column functions and run-date arithmetic.

Differences count calendar boundaries crossed (31 January to 1 February is one day and
one month), which is what the business reports mean by "days" and "months".  Run-date
bounds are computed on the driver as literals so Catalyst can fold them and push them
into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A timestamp-without-zone literal at midnight of the given day."""
    return F.lit(as_date(value).isoformat() + " 00:00:00").cast("timestamp_ntz")


def epoch_seconds(value) -> int:
    """UTC epoch seconds of midnight of the given day."""
    return (as_date(value) - EPOCH).days * 86400


def epoch_day(c) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).cast("int"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp (NULL stays NULL)."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_boundaries(start, end) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (negative if earlier)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_boundaries(start, end) -> Column:
    """Month boundaries crossed: difference of year * 12 + month."""
    s, e = _col(start), _col(end)
    return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))


def year_boundaries(start, end) -> Column:
    return F.year(_col(end)) - F.year(_col(start))


def day_window(as_of, days: int) -> tuple[dt.date, dt.date]:
    """Half-open range of ``days`` days ending at the run date: [as_of - days, as_of)."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)
