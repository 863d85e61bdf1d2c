"""Lifecycle reports: how do customers change segment, how long do they stay, what do they
dispute?

* Migration: monthly snapshots of each person's segment, a panel following the first
  month's people, counts of month-by-month segment paths, and the matrix of moves from
  each segment to each other segment between consecutive months.
* Lifetime: time from a chain's root subscription to each cancellation in the chain
  ("lifetime" here is time, not money), counted by cohort and summarised per product,
  over cohort rows or with every subscription counted.
* Disputes: monthly counts of disputed transactions by outcome, and dispute and approval
  rates per road operator.

A snapshot month is computed from that month's rows only, so adding a later month never
changes earlier snapshots.  Path enumeration works inside one row per person with array
functions; a person has at most a few segments per month, so the paths per person are
bounded by the number of months, never by the size of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.functions import (
    date_lit, day_boundaries, month_boundaries, month_start, norm_lower, tax_digits, tax_is_person, tax_key,
    text_between_first_and_last, ts_lit,
)
from tollworks.operators.joins import bounded_broadcast
from tollworks.operators.sequence import exact_quantiles, quantile_columns
from tollworks.session import fresh_output_dir, materialize
from tollworks.sources.storage import write_table
from tollworks.sources.tables import Tables

PARTNER = "partner"
PARTNER_EXCLUDED_SUB_SEGMENTS = ("insurer",)
PARTNER_EXCLUDED_PLANS = ("digital",)
LIFETIME_SINCE = dt.date(2014, 1, 1)
DEFAULT_AS_OF = "2025-01-01"
ABSENT = "none"
PATH_SEPARATOR = " > "
DISPUTE_STATES = ("under_review", "approved", "refused")

SNAPSHOT_COLUMNS = ["month", "tax_key", "segment", "cancel_month"]


def _single_pair(rows: DataFrame) -> DataFrame:
    """Keep (month, tax_key) with exactly one distinct (segment, cancel_month) pair."""
    pairs = rows.select(*SNAPSHOT_COLUMNS).distinct()
    per = pairs.groupBy("month", "tax_key").agg(
        F.count(F.lit(1)).alias("_pairs"), F.max(F.struct("segment", "cancel_month")).alias("_p"))
    return per.filter(F.col("_pairs") == 1).select(
        "month", "tax_key", F.col("_p.segment").alias("segment"), F.col("_p.cancel_month").alias("cancel_month"))


def _snapshot_rows(active_base: DataFrame, subs: DataFrame, sub_cols: list[str]) -> DataFrame:
    return (active_base.select("subscription_id", norm_lower("segment").alias("segment"),
                               month_start("active_on").alias("month"))
            .join(subs.select("subscription_id", month_start("cancelled_at").alias("cancel_month"), *sub_cols),
                  on="subscription_id", how="inner"))


def direct_snapshots(active_base: DataFrame, subs: DataFrame) -> DataFrame:
    """Per month, persons (outside the partner segment) with exactly one pair of segment
    and cancellation month among their active subscriptions."""
    rows = (_snapshot_rows(active_base, subs, ["tax_id"])
            .filter(F.col("segment") != PARTNER)
            .withColumn("tax_key", tax_key("tax_id"))
            .filter(F.col("tax_key").isNotNull() & tax_is_person("tax_id")))
    return _single_pair(rows)


def _not_in(c: str, values) -> Column:
    return F.coalesce(~norm_lower(c).isin(*values), F.lit(True))


def partner_snapshots(active_base: DataFrame, subs: DataFrame,
                      excluded_sub_segments=PARTNER_EXCLUDED_SUB_SEGMENTS,
                      excluded_plans=PARTNER_EXCLUDED_PLANS) -> DataFrame:
    """The same snapshot for the partner segment, the tax id read from the contract code
    (the text between its first and last '-')."""
    rows = (_snapshot_rows(active_base, subs, ["partner_code", "sub_segment", "plan"])
            .filter((F.col("segment") == PARTNER) & _not_in("sub_segment", excluded_sub_segments) &
                    _not_in("plan", excluded_plans))
            .withColumn("_code_id", text_between_first_and_last(F.col("partner_code")))
            .withColumn("tax_key", tax_key("_code_id"))
            .filter(F.col("tax_key").isNotNull() & (F.length(tax_digits("_code_id")) <= 11)))
    return _single_pair(rows)


def snapshot_months(active_base: DataFrame) -> list[dt.date]:
    """The distinct months of the active base (one small aggregation)."""
    return [r[0] for r in active_base.select(month_start("active_on").alias("m")).distinct().orderBy("m").collect()]


def panel_of(direct: DataFrame, partner: DataFrame, months: list[dt.date]) -> DataFrame:
    """Follow the first month's people over all months; NULL segment when absent."""
    snap = direct.unionByName(partner).select("tax_key", "month", "segment").distinct()
    if not months:
        return snap.limit(0)
    cohort = snap.filter(F.col("month") == F.lit(months[0])).select("tax_key").distinct()
    grid = cohort.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    return grid.join(snap, on=["tax_key", "month"], how="left").select("tax_key", "month", "segment")


def paths_of(panel: DataFrame) -> DataFrame:
    """Every combination of one segment per month, per person, counted per path."""
    per_month = panel.groupBy("tax_key", "month").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("segment"), F.lit(ABSENT)))).alias("segs"))
    per_person = per_month.groupBy("tax_key").agg(F.array_sort(F.collect_list(F.struct("month", "segs"))).alias("_m"))

    def extend(acc: Column, x: Column) -> Column:
        return F.flatten(F.transform(acc, lambda p: F.transform(
            x["segs"], lambda s: F.when(p == F.lit(""), s).otherwise(F.concat(p, F.lit(PATH_SEPARATOR), s)))))

    paths = per_person.select("tax_key", F.explode(F.aggregate("_m", F.array(F.lit("")), extend)).alias("path"))
    return paths.groupBy("path").agg(F.count_distinct("tax_key").cast("long").alias("people"),
                                     F.count(F.lit(1)).cast("long").alias("path_rows"))


def lifetimes_of(subs: DataFrame, since=LIFETIME_SINCE) -> DataFrame:
    """Root-to-cancellation pairs of every chain with a cancellation."""
    roots = (subs.filter(F.col("origin_subscription_id").isNull() &
                         (F.col("started_at") >= F.lit(f"{since} 00:00:00").cast("timestamp_ntz")))
             .select(F.col("subscription_id").alias("root_id"), F.col("started_at").alias("_start"), "sub_segment"))
    ends = (subs.filter(F.col("cancelled_at").isNotNull())
            .select("subscription_id", F.col("first_subscription_id").alias("root_id"), "cancelled_at"))
    pairs = roots.join(ends, on="root_id", how="inner")
    return pairs.select(
        "root_id", "subscription_id", "sub_segment", month_start("_start").alias("entry_month"),
        month_start("cancelled_at").alias("exit_month"),
        day_boundaries(F.col("_start"), F.col("cancelled_at")).cast("int").alias("days"),
        month_boundaries(F.col("_start"), F.col("cancelled_at")).cast("int").alias("months"))


def retention_of(subs: DataFrame, since=LIFETIME_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each monthly cohort of chains that is still subscribed after 0, 1, ... months.

    A chain lives while any of its subscriptions does, so a migration ends nothing.  Chains
    are counted per cohort and months lived first; only those counts, at most one per pair of
    months, are spread over the months they cover.
    """
    cut = ts_lit(as_of)
    started = subs.filter(F.col("started_at") < cut)
    living = F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= cut)
    chains = started.groupBy(F.col("first_subscription_id").alias("subscription_id")).agg(
        F.max(living).alias("_living"), F.max("cancelled_at").alias("_end"))
    roots = started.filter(F.col("origin_subscription_id").isNull() & (F.col("started_at") >= ts_lit(since)))
    lived = F.greatest(month_boundaries("started_at", F.greatest("cancelled_at", "_end")), F.lit(0))
    counts = (roots.join(chains, "subscription_id", "left")
              .select(month_start("started_at").alias("entry_month"),
                      F.when(~(living | F.coalesce("_living", F.lit(False))), lived).alias("lived"))
              .groupBy("entry_month", "lived").agg(F.count(F.lit(1)).alias("n")))
    months = F.sequence(F.lit(0), month_boundaries("entry_month", date_lit(as_of)))
    remaining = F.when(F.col("lived").isNull() | (F.col("lived") >= F.col("months_since")), F.col("n")).otherwise(0)
    return (counts.withColumn("months_since", F.explode(months)).groupBy("entry_month", "months_since")
            .agg(F.sum("n").alias("chains"), F.sum(remaining).alias("remaining"))
            .withColumn("retention", F.col("remaining") / F.col("chains")))


def cohorts_of(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.groupBy("sub_segment", "entry_month", "exit_month", "months").agg(
        F.count(F.lit(1)).cast("long").alias("subscriptions"))


def summary_of(cohorts: DataFrame) -> DataFrame:
    """Statistics of months lived per product (sub-segment variants merged), over cohort
    rows: every (cohort, months) row counts once, whatever its subscription count."""
    rows = cohorts.select(norm_lower("sub_segment").alias("product"), F.col("months").cast("double").alias("months"))
    moments = rows.groupBy("product").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg("months").alias("mean"),
        F.stddev_samp("months").alias("stddev"), F.min("months").alias("min"), F.max("months").alias("max"))
    q = quantile_columns(exact_quantiles(rows, "months", [0.25, 0.5, 0.75], ["product"]), ["product"],
                         {0.25: "p25", 0.5: "p50", 0.75: "p75"}).withColumnRenamed("product", "_qp")
    out = moments.join(q, moments["product"].eqNullSafe(q["_qp"]), "left")
    return out.select("product", "rows", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def weighted_summary_of(cohorts: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """The same statistics with every subscription counted: a cohort row weighs its
    subscription count.

    Rows are never repeated.  Weights are summed per (product, months); months lived is a
    whole number of calendar months since the earliest cohort, so a product has at most a
    few hundred such values and the cumulative weights per product are a small window.
    The sample deviation is taken around the weighted mean in a second pass over the same
    small table, and quantiles interpolate between order statistics of the repeated
    multiset (position ``(n - 1) * p``), located by cumulative weight.
    """
    w = (cohorts.groupBy(norm_lower("sub_segment").alias("product"), F.col("months").cast("double").alias("months"))
         .agg(F.sum("subscriptions").cast("long").alias("_w")))
    totals = w.groupBy(F.col("product").alias("_tp")).agg(
        F.sum("_w").alias("_n"), (F.sum(F.col("_w") * F.col("months")) / F.sum("_w")).alias("mean"),
        F.min("months").alias("min"), F.max("months").alias("max"))
    upto = Window.partitionBy("product").orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (w.withColumn("_cum", F.sum("_w").over(upto))
            .join(totals, F.col("product").eqNullSafe(F.col("_tp")), "inner").drop("_tp"))
    aggs = [F.sum(F.col("_w") * (F.col("months") - F.col("mean")) ** 2).alias("_ss")]
    names = []
    for p in probs:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        name = f"p{int(round(p * 100))}"
        names.append(name)
        for end, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            inside = (F.col("_cum") - F.col("_w") <= pos) & (pos < F.col("_cum"))
            aggs.append(F.max(F.when(inside, F.col("months"))).alias(f"_{name}_{end}"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_{name}_frac"))
    stats = rows.groupBy("product", "_n", "mean", "min", "max").agg(*aggs)
    return stats.select(
        "product", F.col("_n").alias("subscriptions"), "mean",
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("stddev"), "min",
        *[(F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n) for n in names],
        "max")


def transitions_of(panel: DataFrame, months: list[dt.date]) -> DataFrame:
    """People moving from each segment in one snapshot month to each segment in the next
    (``none`` when absent), and their share of the people in the starting cell.

    A person counted in two segments of a month (direct and partner) moves from both, so
    the shares of one starting cell may add up to more than one.  The next month comes
    from a literal map over the snapshot months, so the move is one equi-join of the panel
    with itself on (person, month).
    """
    cells = panel.select("tax_key", "month", F.coalesce(F.col("segment"), F.lit(ABSENT)).alias("segment")).distinct()
    pairs = [x for a, b in zip(months, months[1:]) for x in (F.lit(a), F.lit(b))]
    following = F.create_map(*pairs)[F.col("month")] if pairs else F.lit(None).cast("date")
    start = (cells.select("tax_key", F.col("month").alias("from_month"), F.col("segment").alias("from_segment"),
                          following.alias("to_month"))
             .filter(F.col("to_month").isNotNull()))
    end = cells.select("tax_key", F.col("month").alias("to_month"), F.col("segment").alias("to_segment"))
    moves = start.join(end, on=["tax_key", "to_month"], how="inner").groupBy(
        "from_month", "to_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).cast("long").alias("people"))
    sizes = start.groupBy("from_month", "from_segment").agg(F.count(F.lit(1)).cast("long").alias("_from_people"))
    return (moves.join(sizes, on=["from_month", "from_segment"], how="inner")
            .select("from_month", "to_month", "from_segment", "to_segment", "people",
                    (F.col("people") / F.col("_from_people")).alias("share")))


def dispute_status() -> Column:
    """Dispute status in one spelling: lower case, trimmed, blanks as underscores."""
    return F.regexp_replace(F.lower(F.trim(F.col("dispute_status"))), " ", "_")


def disputes_of(links: DataFrame) -> DataFrame:
    rows = links.filter(F.col("disputed_at").isNotNull()).withColumn("_status", dispute_status())
    return rows.groupBy(F.year("disputed_at").alias("year"), F.month("disputed_at").alias("month")).agg(
        *[F.count_if(F.col("_status") == s).cast("long").alias(s) for s in DISPUTE_STATES])


def operator_disputes_of(links: DataFrame, lanes: DataFrame) -> DataFrame:
    """Per road operator and month of passage: transactions, disputes by outcome, the
    share of transactions disputed and the share of decided disputes approved.

    Transactions are counted per (lane, month) first, so the join with the lanes (a
    fixed-size dimension, broadcast behind a size check) sees one row per lane-month.
    Lanes missing from the lane table fall under a NULL operator.
    """
    status = dispute_status()
    disputed = F.col("disputed_at").isNotNull()
    per_lane = links.groupBy("lane_id", month_start("passed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(disputed).alias("disputed"),
        *[F.count_if(disputed & (status == s)).alias(s) for s in DISPUTE_STATES])
    # A lane listed twice takes its smallest operator id, so the result is deterministic.
    ops = bounded_broadcast(lanes.groupBy("lane_id").agg(F.min("operator_id").alias("operator_id")))
    counts = ["transactions", "disputed", *DISPUTE_STATES]
    per_op = (per_lane.join(ops, on="lane_id", how="left")
              .groupBy("operator_id", "month").agg(*[F.sum(c).cast("long").alias(c) for c in counts]))
    decided = F.col("approved") + F.col("refused")
    return per_op.select(
        "operator_id", "month", *counts,
        (F.col("disputed") / F.col("transactions")).alias("dispute_rate"),
        F.when(decided > 0, F.col("approved") / decided).alias("approval_rate"))


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def direct_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly snapshot of persons outside the partner segment."""
    t = Tables(spark, root)
    return direct_snapshots(t.active_base, t.subscriptions)


def partner_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly snapshot of the partner segment, tax id from the contract code."""
    t = Tables(spark, root)
    return partner_snapshots(t.active_base, t.subscriptions)


def _panel(t: Tables) -> DataFrame:
    # Snapshots and panel are each used twice downstream; storing them once keeps the
    # active base and subscriptions from being rescanned by every branch.
    snaps = materialize(direct_snapshots(t.active_base, t.subscriptions).withColumn("_branch", F.lit("direct"))
                        .unionByName(partner_snapshots(t.active_base, t.subscriptions)
                                     .withColumn("_branch", F.lit(PARTNER))))
    direct = snaps.filter(F.col("_branch") == "direct").drop("_branch")
    partner = snaps.filter(F.col("_branch") == PARTNER).drop("_branch")
    return materialize(panel_of(direct, partner, snapshot_months(t.active_base)))


def migration_panel(spark: SparkSession, root: str) -> DataFrame:
    """The first month's people followed across all months."""
    return _panel(Tables(spark, root))


def migration_paths(spark: SparkSession, root: str) -> DataFrame:
    """People and rows per month-by-month segment path."""
    return paths_of(_panel(Tables(spark, root)))


def segment_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month moves of the panel's people between segments."""
    t = Tables(spark, root)
    return transitions_of(_panel(t), snapshot_months(t.active_base))


def subscription_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Days and months from each chain's root to each cancellation in it."""
    return lifetimes_of(Tables(spark, root).subscriptions)


def subscription_retention(spark: SparkSession, root: str, since=LIFETIME_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention of every monthly cohort, active customers included."""
    return retention_of(Tables(spark, root).subscriptions, since, as_of)


def lifetime_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Lifetimes counted by sub-segment, entry and exit cohort and months lived."""
    return cohorts_of(lifetimes_of(Tables(spark, root).subscriptions))


def lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of months lived per product over cohort rows."""
    return summary_of(cohorts_of(lifetimes_of(Tables(spark, root).subscriptions)))


def lifetime_summary_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of months lived per product with every subscription counted."""
    return weighted_summary_of(cohorts_of(lifetimes_of(Tables(spark, root).subscriptions)))


def dispute_summary(spark: SparkSession, root: str) -> DataFrame:
    """Disputes under review, approved and refused per year and month of opening."""
    return disputes_of(Tables(spark, root).passage_links)


def operator_dispute_rates(spark: SparkSession, root: str) -> DataFrame:
    """Disputes per road operator and month of passage, with dispute and approval rates."""
    t = Tables(spark, root)
    return operator_disputes_of(t.passage_links, t.lanes)


def run_migration_study(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write monthly snapshots (partitioned by month), the panel and the path counts."""
    t = Tables(spark, root)
    direct = direct_snapshots(t.active_base, t.subscriptions).withColumn("branch", F.lit("direct"))
    partner = partner_snapshots(t.active_base, t.subscriptions).withColumn("branch", F.lit(PARTNER))
    write_table(direct.unionByName(partner), out_dir + "/snapshots", partition_by=["month"])
    snaps = spark.read.parquet(out_dir + "/snapshots")
    snaps = snaps.withColumn("month", F.col("month").cast("date"))
    panel = panel_of(snaps.filter(F.col("branch") == "direct").drop("branch"),
                     snaps.filter(F.col("branch") == PARTNER).drop("branch"), snapshot_months(t.active_base))
    write_table(panel, out_dir + "/panel")
    write_table(paths_of(spark.read.parquet(out_dir + "/panel")), out_dir + "/paths")
    return spark.read.parquet(out_dir + "/paths")


def migration_study(spark: SparkSession, root: str) -> DataFrame:
    """Monthly migration study; returns the path counts it stored."""
    return run_migration_study(spark, root, fresh_output_dir(spark, "migration_study"))


