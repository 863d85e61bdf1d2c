"""Join helpers: size-checked broadcast, latest row per key, null-safe key conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables (lanes, parameters, reported shares) are broadcast only below this
# many rows and below this estimated size; above either bound the join falls back to
# Spark's own choice (shuffle, or a broadcast that adaptive execution proves at run time).
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20

# Bytes per value used to bound a row's size; text and binary count as their average
# length in Spark's size estimates, nested and unknown types generously.
_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4, "bigint": 8,
          "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 20, "binary": 100}


def estimated_row_bytes(schema: T.StructType) -> int:
    """Estimated in-memory bytes of one row of ``schema`` (8 bytes of row overhead)."""
    total = 8
    for field in schema.fields:
        name = field.dataType.simpleString()
        if isinstance(field.dataType, T.DecimalType):
            total += 8 if field.dataType.precision <= 18 else 16
        else:
            total += _WIDTH.get(name, 200)
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows and
    that those rows fit in ``max_bytes`` by the estimated row width.

    The check is a bounded count: it stops after the bound plus one row, so it is cheap
    even when the table turns out to be large.  Larger tables are returned unhinted.
    """
    bound = max(1, min(max_rows, max_bytes // estimated_row_bytes(df.schema)))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition that treats two NULL keys as equal."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], pick: str = "max") -> DataFrame:
    """Whole row with the greatest (or least) ``order`` per key, as one aggregation.

    Uses ``max(struct(order..., values...))`` so Spark aggregates partially on the map
    side: a key holding a third of all rows still sends one row per map task to the
    shuffle, unlike a ``row_number`` window that would gather that key into one task.
    Ties on ``order`` are broken by the value columns, so the result is deterministic.
    """
    fields = list(order) + [v for v in values if v not in order]
    agg = F.max if pick == "max" else F.min
    packed = agg(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in fields])
