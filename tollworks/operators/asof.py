"""As-of lookup within a key: the nearest marker row before or after each row.

Spark has no as-of join.  The usual window (``partitionBy(key).orderBy(seq)``) puts every
row of a key into one task, and one account may hold a third of the ledger.  This
operator splits each key into buckets of its ordering column, scans within
``(key, bucket)`` in parallel, then carries the nearest marker across buckets through a
small per-bucket summary.  Work per task is bounded by the bucket width, not by the
size of the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def nearest_marker(df: DataFrame, keys: Sequence[str], order: str, is_marker: Column,
                   carry: Sequence[str], direction: str = "next", prefix: str = "m_",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Attach, to every row, the nearest marker row of the same key strictly after
    (``direction="next"``) or strictly before (``"previous"``) it in ``order``.

    ``order`` must be an integral column, unique within a key (a posting sequence such as
    ``entry_id``).  Adds ``{prefix}{order}`` and ``{prefix}{c}`` for each carried column;
    they are NULL where no such marker exists.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    nxt = direction == "next"
    fields = [order] + [c for c in carry if c != order]
    marker = F.when(is_marker, F.struct(*[F.col(c).alias(c) for c in fields]))
    pick = F.min if nxt else F.max
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    base = df.withColumn("_bucket", bucket).withColumn("_marker", marker)

    # Growing frames only: rows after the current one are scanned in descending order,
    # so each frame extends the previous one and the scan stays linear.
    within_order = F.col(order).desc() if nxt else F.col(order).asc()
    within = Window.partitionBy(*keys, "_bucket").orderBy(within_order).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = base.withColumn("_near", pick("_marker").over(within))

    # One row per (key, bucket): its first (next) or last (previous) marker, then the
    # nearest marker of the later (earlier) buckets.  This table has rows per bucket,
    # not per ledger row, so a scan over a whole key is cheap.
    summary = base.groupBy(*keys, "_bucket").agg(pick("_marker").alias("_edge"))
    across_order = F.col("_bucket").desc() if nxt else F.col("_bucket").asc()
    across = Window.partitionBy(*keys).orderBy(across_order).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", pick("_edge").over(across).alias("_carry"))

    joined = scanned.join(summary, on=[*keys, "_bucket"], how="left")
    found = F.coalesce(F.col("_near"), F.col("_carry"))
    out = joined.withColumn("_found", found)
    for c in fields:
        out = out.withColumn(prefix + c, F.col("_found")[c])
    return out.drop("_bucket", "_marker", "_near", "_carry", "_found")
