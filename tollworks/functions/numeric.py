"""Null-safe arithmetic: ratios that give NULL rather than failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_pct(num, den) -> Column:
    """num * 100 / den, 0 when both are 0, NULL when only the divisor is 0."""
    n, d = _col(num), _col(den)
    return (F.when((d == 0) & (n == 0), F.lit(0.0))
            .otherwise(F.try_divide(n.cast("double") * 100.0, d.cast("double"))))
