"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["customers", "subscriptions", "message_passages", "file_details", "passage_links", "ledger",
          "monthly_metrics", "active_base", "vendor_delivery", "lanes", "score_params", "reported_shares",
          "replacement_history"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isinf(f) or math.isnan(f):
            return f
        return round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, sql: str, root: str, places: int = 6, cols=None):
    cols = cols or spark_df.columns
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    exact = [tuple(_norm(r[i], 12) for i in idx) for r in duck_rows]
    mine = [tuple(_norm(v, 12) for v in r) for r in rows_of_spark(spark_df, cols)]
    # Sort on values rounded coarsely so float noise cannot reorder rows, then compare
    # with a tolerance.
    coarse = 3

    def order(row):
        return _key(tuple(_norm(v, coarse) for v in row))

    expected = sorted(exact, key=order)
    actual = sorted(mine, key=order)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    tol = 10.0 ** (-places)
    for a, e in zip(actual, expected):
        assert all(_same(x, y, tol) for x, y in zip(a, e)), f"\nspark:  {a}\nduckdb: {e}"
