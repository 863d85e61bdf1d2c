"""Payer scorecard: who are the good payers, by fixed rules?

Three months of billing metrics per subscription are scored by point bands (billing
status, balances, top-up errors, tickets, billed-fee rates, passages) and summed into a
score of at most 365.  A month without a row counts all its metrics as 0.

The three months are merged with one aggregation per subscription into an array of month
records; scoring then runs over that array with higher-order functions inside each row,
so the score needs no further shuffle.  Bands are data (:data:`COUNT_BANDS` and friends),
and the ``when`` chains are built from them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.functions import norm_lower, safe_pct
from tollworks.operators.sequence import exact_quantiles, quantile_columns
from tollworks.session import fresh_output_dir
from tollworks.sources.storage import export_csv, write_table
from tollworks.sources.tables import Tables

DEFAULT_MONTHS = (dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1))
COUNT_METRICS = ["top_up_errors", "tickets", "highway_passages", "parking_passages", "transit_passages"]

# Billing status words that earn the billing points.
GOOD_BILLING = ("paid", "exempt")
BILLING_POINTS = 30.0
BALANCE_POINTS, BALANCE_FLOOR = 20.0, 30.0
# Count bands: (strict upper bound, points); values at or above the last bound earn 0.
COUNT_BANDS = {
    "top_up_errors": [(5.25, 7.5), (10.5, 5.0), (15.75, 2.5)],
    "tickets": [(11.25, 7.5), (22.5, 5.0), (33.75, 2.5)],
}
# Rate bands: 0 at zero, then (inclusive upper bound, points); above the last bound NULL.
RATE_BANDS = [(25.0, 2.5), (50.0, 5.0), (75.0, 7.5), (100.0, 10.0)]
# Passage bands: 0 at zero; 2.5, 5, 7.5 up to one, two and three steps inclusive; 10 above.
PASSAGE_STEPS = {"highway": 25.0, "parking": 5.0, "transit": 10.0}
PASSAGE_POINTS = [2.5, 5.0, 7.5]
PASSAGE_TOP = 10.0

METRICS = ["billing", "balance", "top_up_errors", "tickets", "postcode", "card", "highway", "parking", "transit"]


def _month_record(month: dt.date) -> Column:
    """The record of one month for the current row (only rows of that month)."""
    return F.when(F.col("month") == F.lit(month), F.struct(
        norm_lower("billing_status").alias("billing_status"),
        F.col("month_end_balance").cast("double").alias("month_end_balance"),
        *[F.col(c).alias(c) for c in COUNT_METRICS],
        "postcode_billed", "postcode_fees", "card_prefix_billed", "card_prefix_fees"))


def merged_months(metrics: DataFrame, months: Sequence[dt.date] = DEFAULT_MONTHS) -> DataFrame:
    """One row per subscription present in any of the months: ``subscription_id``,
    ``current_balance`` (of its latest month with a row) and ``months``, an array of one
    record per month with gaps filled by zeros."""
    months = list(months)
    rows = metrics.filter(F.col("month").isin(*[F.lit(m) for m in months]))
    agg = rows.groupBy("subscription_id").agg(
        *[F.max(_month_record(m)).alias(f"_m{i}") for i, m in enumerate(months)],
        F.max(F.struct("month", F.col("current_balance").cast("double").alias("v"))).alias("_latest"))
    current = F.coalesce(F.col("_latest.v"), F.lit(0.0))

    def filled(i: int, m: dt.date) -> Column:
        r = F.col(f"_m{i}")
        zero = F.lit(0).cast("long")
        counts = {c: F.coalesce(r[c], zero) for c in COUNT_METRICS + ["postcode_billed", "postcode_fees",
                                                                          "card_prefix_billed", "card_prefix_fees"]}
        return F.struct(
            F.lit(m).alias("month"), r["billing_status"].alias("billing_status"),
            F.coalesce(r["month_end_balance"], F.lit(0.0)).alias("month_end_balance"),
            current.alias("current_balance"),
            *[counts[c].alias(c) for c in COUNT_METRICS],
            safe_pct(counts["postcode_billed"], counts["postcode_fees"]).alias("postcode_rate"),
            safe_pct(counts["card_prefix_billed"], counts["card_prefix_fees"]).alias("card_rate"))

    return agg.select("subscription_id", current.alias("current_balance"),
                      F.array(*[filled(i, m) for i, m in enumerate(months)]).alias("months"))


INPUT_COLUMNS = ["month", "billing_status", "month_end_balance", "current_balance", *COUNT_METRICS,
                 "postcode_rate", "card_rate"]


def inputs_of(merged: DataFrame) -> DataFrame:
    """One row per (subscription, month)."""
    return (merged.select("subscription_id", F.explode("months").alias("_r"))
            .select("subscription_id", *[F.col("_r." + c).alias(c) for c in INPUT_COLUMNS]))


# ---------------------------------------------------------------------------------------
# Band rules
# ---------------------------------------------------------------------------------------

def count_points(x: Column, bands) -> Column:
    expr = None
    for bound, pts in bands:
        expr = (F.when(x < F.lit(bound), F.lit(pts)) if expr is None else expr.when(x < F.lit(bound), F.lit(pts)))
    return expr.otherwise(F.lit(0.0))


def rate_points(x: Column) -> Column:
    expr = F.when(x == 0, F.lit(0.0))
    for bound, pts in RATE_BANDS:
        expr = expr.when(x <= F.lit(bound), F.lit(pts))
    return expr.otherwise(F.lit(None).cast("double"))


def passage_points(x: Column, step: float) -> Column:
    expr = F.when(x == 0, F.lit(0.0))
    for k, pts in enumerate(PASSAGE_POINTS, start=1):
        expr = expr.when(x <= F.lit(step * k), F.lit(pts))
    return expr.otherwise(F.lit(PASSAGE_TOP))


def month_points(r) -> dict[str, Column]:
    """Points of the nine metrics of one month record (a struct column or a row)."""
    return {
        "billing": F.when(r["billing_status"].isin(*GOOD_BILLING), F.lit(BILLING_POINTS)).otherwise(F.lit(0.0)),
        "balance": F.when(r["month_end_balance"] >= F.lit(BALANCE_FLOOR), F.lit(BALANCE_POINTS)).otherwise(F.lit(0.0)),
        "top_up_errors": count_points(r["top_up_errors"], COUNT_BANDS["top_up_errors"]),
        "tickets": count_points(r["tickets"], COUNT_BANDS["tickets"]),
        "postcode": rate_points(r["postcode_rate"]),
        "card": rate_points(r["card_rate"]),
        "highway": passage_points(r["highway_passages"], PASSAGE_STEPS["highway"]),
        "parking": passage_points(r["parking_passages"], PASSAGE_STEPS["parking"]),
        "transit": passage_points(r["transit_passages"], PASSAGE_STEPS["transit"]),
    }


def band_points_of(inputs: DataFrame) -> DataFrame:
    """One row per (subscription, month, metric) with its points."""
    pts = month_points(F.col("_r"))
    entries = [F.struct(F.lit(m).alias("metric"), pts[m].alias("points")) for m in METRICS]
    return (inputs.select("subscription_id", "month", F.struct(*INPUT_COLUMNS).alias("_r"))
            .select("subscription_id", "month", F.explode(F.array(*entries)).alias("_p"))
            .select("subscription_id", "month", "_p.metric", "_p.points"))


def score_of(merged: DataFrame) -> DataFrame:
    """Sum of the 27 monthly terms plus the current-balance term; NULL if any is NULL."""
    def month_total(r: Column) -> Column:
        pts = month_points(r)
        total = None
        for m in METRICS:
            total = pts[m] if total is None else total + pts[m]
        return total

    monthly = F.transform("months", month_total)
    summed = F.aggregate(monthly, F.lit(0.0), lambda acc, v: acc + v)
    balance = F.when(F.col("current_balance") >= F.lit(BALANCE_FLOOR), F.lit(BALANCE_POINTS)).otherwise(F.lit(0.0))
    return merged.select("subscription_id", (summed + balance).alias("score"))


def distribution_of(scores: DataFrame) -> DataFrame:
    return scores.groupBy("score").agg(F.count(F.lit(1)).cast("long").alias("subscriptions"))


def band_shares_of(points: DataFrame) -> DataFrame:
    """Share of subscriptions in each band (points value, NULL included) of each metric
    and month.  Counts are reduced per band before the small share window runs."""
    bands = points.groupBy("month", "metric", "points").agg(F.count(F.lit(1)).cast("long").alias("subscriptions"))
    per_metric = Window.partitionBy("month", "metric")
    return bands.withColumn("share", F.col("subscriptions") / F.sum("subscriptions").over(per_metric))


def trimmed_quartiles_of(metrics: DataFrame, trim: float = 0.2) -> DataFrame:
    """Quartiles of the middle rows of each count metric (lowest and highest ``trim``
    share of rows set aside by rank)."""
    entries = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in COUNT_METRICS]
    long = metrics.select(F.explode(F.array(*entries)).alias("_e")).select("_e.metric", "_e.value")
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["metric"], trim=trim)
    return quantile_columns(q, ["metric"], {0.25: "q1", 0.5: "q2", 0.75: "q3"}).select(
        "metric", F.col("kept").cast("long").alias("kept"), "q1", "q2", "q3")


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def scorecard_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Three months per subscription, gaps filled with zero, billed-fee rates computed."""
    return inputs_of(merged_months(Tables(spark, root).monthly_metrics))


def band_points(spark: SparkSession, root: str) -> DataFrame:
    """Points per subscription, month and metric."""
    return band_points_of(inputs_of(merged_months(Tables(spark, root).monthly_metrics)))


def scorecard_band_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscriptions per band of each metric and month, for reviewing band edges."""
    return band_shares_of(band_points_of(inputs_of(merged_months(Tables(spark, root).monthly_metrics))))


def payer_score(spark: SparkSession, root: str) -> DataFrame:
    """Payer score per subscription, 0 to 365."""
    return score_of(merged_months(Tables(spark, root).monthly_metrics))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions per payer score."""
    return distribution_of(score_of(merged_months(Tables(spark, root).monthly_metrics)))


def trimmed_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the middle 60% of rows of each count metric."""
    return trimmed_quartiles_of(Tables(spark, root).monthly_metrics)


def run_scorecard(spark: SparkSession, root: str, out_dir: str,
                  months: Sequence[dt.date] = DEFAULT_MONTHS) -> DataFrame:
    """Score every subscription, store the scorecard table and export it as CSV."""
    scores = score_of(merged_months(Tables(spark, root).monthly_metrics, months))
    write_table(scores, out_dir + "/payer_scorecard")
    stored = spark.read.parquet(out_dir + "/payer_scorecard")
    export_csv(stored, out_dir + "/payer_scorecard_csv")
    return stored


def payer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The stored payer scorecard of the last three months."""
    return run_scorecard(spark, root, fresh_output_dir(spark, "payer_scorecard"))
