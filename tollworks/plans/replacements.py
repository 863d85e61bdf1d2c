"""Follow-up of tag replacements: did the new tag fix the reads, and which tags may still be chosen?

``replacement_history`` holds one row per tag swapped after a batch.  Reads are counted per
device and day before they meet the swaps, so a busy device brings a row a day to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import norm_upper
from tollworks.plans.tags import (
    DEFAULT_AS_OF, READ_FAIL, UNCLASSIFIED, active_subscriptions, classify_file_reads, classify_message_reads,
)
from tollworks.sources.tables import Tables

EFFECT_DAYS = 30


def daily_reads(passages: DataFrame, details: DataFrame) -> DataFrame:
    """Classified reads and failures per device and day over both feeds; every read counts once."""
    message = classify_message_reads(passages, days=None).dropDuplicates(["item_id"])
    columns = ["device_id", "day", "outcome"]
    both = message.select(*columns).unionByName(classify_file_reads(details, days=None).select(*columns))
    return (both.filter((F.col("outcome") != UNCLASSIFIED) & (F.col("device_id") != ""))
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("reads"), F.count_if(F.col("outcome") == READ_FAIL).alias("failures")))


def effect_of(swaps: DataFrame, reads: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Per swap: failure rate of the old device in the ``days`` before it and of the new one in
    the ``days`` from it on.  A missing or blank device has no reads; a rate without reads is NULL."""
    keys = ["subscription_id", "replaced_on"]
    swaps = swaps.dropDuplicates(keys).select(
        *keys, norm_upper("old_device_id").alias("old_device_id"), norm_upper("new_device_id").alias("new_device_id"))
    periods = swaps.select("*", F.explode(F.array(
        F.struct(F.lit("before").alias("period"), F.col("old_device_id").alias("device"),
                 F.date_sub("replaced_on", days).alias("first"), F.col("replaced_on").alias("end")),
        F.struct(F.lit("after").alias("period"), F.col("new_device_id").alias("device"),
                 F.col("replaced_on").alias("first"), F.date_add("replaced_on", days).alias("end")))).alias("p"))
    matched = periods.join(reads, (F.col("p.device") == F.col("device_id")) & (F.col("day") >= F.col("p.first")) &
                           (F.col("day") < F.col("p.end")), "left")

    def total(column: str, period: str):
        counted = F.sum(F.when(F.col("p.period") == period, F.col(column)))
        return F.coalesce(counted, F.lit(0)).cast("long").alias(f"{column}_{period}")

    counts = matched.groupBy(*keys, "old_device_id", "new_device_id").agg(
        *[total(column, period) for period in ("before", "after") for column in ("reads", "failures")])
    before, after = (F.try_divide(F.col(f"failures_{p}").cast("double"), F.col(f"reads_{p}").cast("double"))
                     for p in ("before", "after"))
    return counts.select(
        *keys, "old_device_id", "new_device_id", "reads_before", "failures_before", before.alias("rate_before"),
        "reads_after", "failures_after", after.alias("rate_after"), (after - before).alias("change"))


def open_subscriptions(subs: DataFrame, swaps: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active subscriptions whose device is surely not among the replaced ones.

    One replaced device that is unknown could be any device, so it leaves no subscription at
    all; a subscription without a device stays only while nothing has been replaced.
    """
    active = active_subscriptions(subs, as_of).select("subscription_id", "tag_id", "device_id")
    swapped, known = swaps.agg(F.count(F.lit(1)), F.count("old_device_id")).first()
    if not swapped:
        return active
    if known < swapped:
        return active.limit(0)
    replaced = swaps.select(norm_upper("old_device_id").alias("_replaced")).distinct()
    return (active.filter(F.col("device_id").isNotNull())
            .join(replaced, norm_upper("device_id") == F.col("_replaced"), "left_anti"))


def replacement_effect(spark: SparkSession, root: str) -> DataFrame:
    """Failure rates of every replaced tag's reads before and after its swap."""
    t = Tables(spark, root)
    return effect_of(t.replacement_history, daily_reads(t.message_passages, t.file_details))


def open_tags(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active subscriptions that the next replacement batch may still choose."""
    t = Tables(spark, root)
    return open_subscriptions(t.subscriptions, t.replacement_history, as_of)
