"""Global numbering and exact order statistics without a single-partition window.

``row_number()`` over an unpartitioned window (or one partitioned by a label with two
values) runs in one task.  Here the table is range-partitioned by a global sort, each
partition numbers its own rows, and a tiny table of per-partition counts turns local
numbers into global ones.  The sorted table is checkpointed into the cluster's shared
checkpoint folder, so the numbering stays identical if a lost executor forces a
recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollworks.operators.joins import bounded_broadcast
from tollworks.session import checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ranked_with_sizes(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                      name: str = "seq", start: int = 1, checkpoint: bool = True
                      ) -> tuple[DataFrame, DataFrame]:
    """Number rows ``start, start+1, ...`` in ``order`` within each group.

    Returns the numbered rows and a table of group sizes (``group_cols..., _n``).  Meant
    for few groups (none, a label, a metric): the per-partition count table has at most
    one row per (partition, group) boundary and is broadcast after a size check.  ``order`` should be a total
    order (add a unique key) when ties must be numbered reproducibly.
    """
    spark = df.sparkSession
    sort_cols = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ordered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_dir(spark)
        ordered = ordered.checkpoint(eager=True)
    ordered = (ordered
               .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
               .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)))

    counts = ordered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if checkpoint:
        # At most one row per (partition, group): stored once, its size is then checked
        # cheaply before it is broadcast.
        counts = counts.checkpoint(eager=True)
    sizes = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_n"))

    # Renamed columns referenced by name: both sides derive from ``ordered``.
    small = bounded_broadcast(counts.select(F.col("_part").alias("_s_part"),
                                            *[F.col(g).alias("_s_" + g) for g in group_cols], "_offset", "_first"))
    cond = F.col("_part") == F.col("_s_part")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col("_s_" + g))
    joined = ordered.join(small, cond, "inner")
    numbered = joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).alias(name))
    return numbered, sizes


def global_sequence(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                    name: str = "seq", start: int = 1, checkpoint: bool = True) -> DataFrame:
    """Number a whole table (or each of a few large groups) 1..N in ``order``."""
    numbered, _ = ranked_with_sizes(df, order, group_cols, name, start, checkpoint)
    return numbered


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    trim: float = 0.0) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Non-NULL values of ``value`` are ranked per group; with ``trim`` > 0 the lowest and
    highest ``floor(trim * n)`` rows are set aside first.  For a kept count ``m`` the
    quantile ``p`` sits at rank ``(m - 1) * p``, between two rows at most.

    Rows are first counted per distinct value, so a value that most rows hold is one row from
    then on.  The counts are sorted over many partitions, and only the partitions in which a
    wanted rank falls are added up value by value.

    Returns one row per (group, prob): ``group_cols..., prob, kept, quantile``.
    """
    groups = list(group_cols)
    counts = (df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ordered = materialize(counts.orderBy(*[F.col(g).asc_nulls_first() for g in groups], "_v")
                          .withColumn("_part", F.spark_partition_id()))

    # One row per (group, partition): how many of the group's rows come before it.
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*groups, "_part").agg(F.sum("_c").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("_total", F.sum("_n").over(whole)))
    low_rank = (F.col("kept") - 1).cast("double") * F.col("prob")
    wanted = (parts.withColumn("_t", F.floor(F.col("_total") * F.lit(float(trim))).cast("long"))
              .withColumn("kept", F.col("_total") - 2 * F.col("_t")).filter(F.col("kept") > 0)
              .withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("_frac", low_rank - F.floor(low_rank))
              .withColumn("_upper", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("_rank", F.col("_t") + F.when(F.col("_upper"), F.ceil(low_rank)).otherwise(F.floor(low_rank))
                          - F.col("_before"))
              .filter((F.col("_rank") >= 0) & (F.col("_rank") < F.col("_n")))
              .select(*[F.col(g).alias("_w_" + g) for g in groups], F.col("_part").alias("_w_part"),
                      "prob", "kept", "_frac", "_upper", "_rank"))
    wanted = bounded_broadcast(materialize(wanted))

    same_part = F.col("_part") == F.col("_w_part")
    for g in groups:
        same_part = same_part & F.col(g).eqNullSafe(F.col("_w_" + g))
    through = Window.partitionBy(*groups, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (ordered.join(wanted, same_part, "left_semi").withColumn("_end", F.sum("_c").over(through))
              .join(wanted, same_part & (F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_c"))))
    ends = picked.groupBy(*groups, "prob", "kept", "_frac").agg(
        F.max(F.when(~F.col("_upper"), F.col("_v"))).alias("_lo"), F.max(F.when(F.col("_upper"), F.col("_v"))).alias("_hi"))
    return ends.select(*groups, "prob", "kept",
                       (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("quantile"))


def quantile_columns(long_q: DataFrame, group_cols: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot the long output of :func:`exact_quantiles` to one column per probability."""
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(n) for p, n in names.items()]
    return long_q.groupBy(*group_cols).agg(F.max("kept").alias("kept"), *aggs)
