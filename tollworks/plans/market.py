"""Market share: what is each tag provider's share of toll volume, by state and nationally?

Road operators report each provider's share of their monthly volume.  Our own passages
give the volume per operator, month and state on concession lanes; multiplying by the
reported shares estimates each provider's volume.  Shares per state follow, states without
observations take their region's mean, and the national share weights states by their
number of lanes.

Only the volume count touches the passage table (one aggregation after a join with the
lane registry, a fixed-size dimension broadcast behind a size check).  Everything after
it works on per-operator-month rows, which are few; the queries store that small table
once in the checkpoint folder, so the passage table is scanned once however many steps
reuse it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.functions import month_start, ts_lit
from tollworks.operators.joins import bounded_broadcast
from tollworks.session import fresh_output_dir, materialize
from tollworks.sources.storage import write_table
from tollworks.sources.tables import Tables

VOLUME_SINCE = dt.date(2024, 6, 1)
PROVIDERS = ["a", "b", "c", "d", "e"]
NO_GROUP = "no group"
CONCESSION = "concession"
HEADLINE_MONTHS = 9


def clean_operator_name(c) -> Column:
    """Lower case; cut at the first ' - '; drop a trailing ' s.a.', ' s/a' or ' sa';
    collapse runs of white space; trim."""
    col = F.col(c) if isinstance(c, str) else c
    x = F.substring_index(F.lower(col), " - ", 1)
    x = F.regexp_replace(x, r" (s\.a\.|s/a|sa)$", "")
    x = F.regexp_replace(x, r"\s+", " ")
    return F.trim(x)


def lane_registry_of(lanes: DataFrame) -> DataFrame:
    """Concession lanes with operator, group ('no group' when missing) and state."""
    return (lanes.filter(F.col("partner_type") == CONCESSION)
            .select("lane_id", "operator_id", "legal_name",
                    F.coalesce(F.col("group_name"), F.lit(NO_GROUP)).alias("group_name"), "state")
            .dropDuplicates(["lane_id"]))


def monthly_volume_of(links: DataFrame, registry: DataFrame, since=VOLUME_SINCE) -> DataFrame:
    """Transactions per (operator name as stored, group, month, state) on concession lanes."""
    recent = links.filter(F.col("passed_at") >= ts_lit(since)).select("lane_id", "passed_at")
    joined = recent.join(bounded_broadcast(registry), on="lane_id", how="inner")
    return joined.groupBy("legal_name", "group_name", month_start("passed_at").alias("month"), "state").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"))


def reported_operator_names(shares: DataFrame) -> DataFrame:
    return shares.select(clean_operator_name("operator").alias("operator")).distinct()


def canonical_volume(volume: DataFrame, shares: DataFrame) -> DataFrame:
    """Volume rows whose cleaned name matches a reported operator, summed over variants."""
    named = volume.withColumn("operator", clean_operator_name("legal_name"))
    kept = named.join(bounded_broadcast(reported_operator_names(shares)), on="operator", how="left_semi")
    return kept.groupBy("operator", "month", "state").agg(F.sum("transactions").cast("long").alias("transactions"))


def provider_columns() -> list[str]:
    return [f"provider_{p}" for p in PROVIDERS]


def merged_shares(shares: DataFrame) -> DataFrame:
    """Complete share rows only, merged per cleaned operator and month by the mean."""
    complete = shares.dropna(subset=provider_columns())
    return (complete.withColumn("operator", clean_operator_name("operator"))
            .groupBy("operator", "month").agg(*[F.avg(c).alias(c) for c in provider_columns()]))


def provider_estimates(canonical: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per (operator, month, state, provider): volume times reported share."""
    joined = canonical.join(bounded_broadcast(merged_shares(shares)), on=["operator", "month"], how="inner")
    entries = [F.struct(F.lit(p).alias("provider"), F.col(f"provider_{p}").alias("_share")) for p in PROVIDERS]
    long = joined.select("operator", "month", "state", "transactions", F.explode(F.array(*entries)).alias("_e"))
    return long.select("operator", "month", "state", F.col("_e.provider").alias("provider"), "transactions",
                       (F.col("transactions") * F.col("_e._share")).alias("estimate"))


def state_shares(estimates: DataFrame) -> DataFrame:
    """Each provider's fraction of its state-month estimated volume (NULL if the total is 0)."""
    per = estimates.groupBy("state", "month", "provider").agg(F.sum("estimate").alias("_est"))
    total = F.sum("_est").over(Window.partitionBy("state", "month"))
    return per.select("state", "month", "provider", F.try_divide(F.col("_est"), total).alias("share"))


def imputed_shares(shares: DataFrame, lanes: DataFrame) -> DataFrame:
    """Observed state shares plus, for states without rows in a month, the plain mean of
    the observed states of their region in that month."""
    regions = lanes.select("state", "region").distinct()
    observed = shares.join(bounded_broadcast(regions), on="state", how="inner")
    region_mean = observed.groupBy("region", "month", "provider").agg(F.avg("share").alias("share"))
    candidates = regions.join(region_mean, on="region", how="inner")
    seen = shares.select("state", "month").distinct()
    imputed = candidates.join(seen, on=["state", "month"], how="left_anti")
    return (shares.select("state", "month", "provider", "share", F.lit(False).alias("imputed"))
            .unionByName(imputed.select("state", "month", "provider", "share", F.lit(True).alias("imputed"))))


def national_shares(imputed: DataFrame, lanes: DataFrame) -> DataFrame:
    """Monthly national share per provider: state shares weighted by lane count."""
    weights = lanes.groupBy("state").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    joined = imputed.join(bounded_broadcast(weights), on="state", how="inner")
    return joined.groupBy("month", "provider").agg(
        (F.sum(F.col("share") * F.col("_w")) / F.sum("_w")).alias("share"))


def headline(national: DataFrame, months: int = HEADLINE_MONTHS) -> DataFrame:
    """Mean national share over the latest ``months`` months, as a percentage (2 places)."""
    recent = (national.select("month").distinct()
              .withColumn("_r", F.row_number().over(Window.orderBy(F.col("month").desc())))
              .filter(F.col("_r") <= months).select("month"))
    kept = national.join(recent, on="month", how="left_semi")
    return kept.groupBy("provider").agg(
        F.count_distinct("month").cast("int").alias("months_used"),
        F.round(F.avg("share") * 100.0, 2).alias("share_pct"))


def trend(national: DataFrame, imputed: DataFrame, n: int = 1) -> DataFrame:
    """Long-form series, national (state NULL) and per state, with an n-month trailing mean."""
    series = (national.select(F.lit(None).cast("string").alias("state"), "provider", "month", "share")
              .unionByName(imputed.select("state", "provider", "month", "share")))
    w = Window.partitionBy("state", "provider").orderBy("month").rowsBetween(-(n - 1), 0)
    return series.withColumn("smoothed", F.avg("share").over(w))


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def _canonical(t: Tables) -> DataFrame:
    # One row per operator, month and state, reused by every later step: the passage
    # table is scanned once.
    return materialize(canonical_volume(monthly_volume_of(t.passage_links, lane_registry_of(t.lanes)),
                                        t.reported_shares))


def _imputed(t: Tables) -> DataFrame:
    return imputed_shares(state_shares(provider_estimates(_canonical(t), t.reported_shares)), t.lanes)


def lane_registry(spark: SparkSession, root: str) -> DataFrame:
    """Concession lanes with operator, group and state."""
    return lane_registry_of(Tables(spark, root).lanes)


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per operator, group, month and state on concession lanes."""
    t = Tables(spark, root)
    return monthly_volume_of(t.passage_links, lane_registry_of(t.lanes))


def canonical_operator(spark: SparkSession, root: str) -> DataFrame:
    """Volume per cleaned operator name matching the reported shares."""
    return _canonical(Tables(spark, root))


def provider_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's monthly volume split among providers by reported shares."""
    t = Tables(spark, root)
    return provider_estimates(_canonical(t), t.reported_shares)


def state_share(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's fraction of its state's estimated volume per month."""
    t = Tables(spark, root)
    return state_shares(provider_estimates(_canonical(t), t.reported_shares))


def impute_state_share(spark: SparkSession, root: str) -> DataFrame:
    """Observed state shares plus regional means for unobserved states."""
    return _imputed(Tables(spark, root))


def national_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly national share per provider, weighted by lane count."""
    t = Tables(spark, root)
    return national_shares(_imputed(t), t.lanes)


def share_headline(spark: SparkSession, root: str, months: int = HEADLINE_MONTHS) -> DataFrame:
    """Each provider's mean national share over the last nine months, as a percentage."""
    t = Tables(spark, root)
    return headline(national_shares(_imputed(t), t.lanes), months)


def share_trend(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Smoothed share series, nationally and per state."""
    t = Tables(spark, root)
    imputed = _imputed(t)
    return trend(national_shares(imputed, t.lanes), imputed, n)


def run_market_share(spark: SparkSession, root: str, out_dir: str, months: int = HEADLINE_MONTHS,
                     n: int = 1) -> DataFrame:
    """Write state, national and trend tables, then report the headline from them."""
    t = Tables(spark, root)
    write_table(_imputed(t), out_dir + "/state_share")
    imputed = spark.read.parquet(out_dir + "/state_share")
    write_table(national_shares(imputed, t.lanes), out_dir + "/national_share")
    national = spark.read.parquet(out_dir + "/national_share")
    write_table(trend(national, imputed, n), out_dir + "/share_trend")
    return headline(national, months)


def market_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline share of each provider, with the share tables stored."""
    return run_market_share(spark, root, fresh_output_dir(spark, "market_share_report"))
