"""Tag replacement: which tags fail to read so often that they should be replaced?

Passages arrive through two feeds.  The message feed reports one passage per message item
(with resends); the file feed reports one line per passage.  Each read is classified as a
success or a failure, scored by the weights of the tag's segment, summed per device and
day, floored at zero per day, and summed over a 30-day window.  The highest scores of each
segment, within the segment's quota, form the next replacement batch.

Every step is one lazy DataFrame plan.  The window is a literal range on the raw columns
(``epoch_s``, ``passed_at``), so it is pushed into the Parquet scans.  Reads are
aggregated per (device, day, feed, outcome) before they meet the subscription table, so
the busiest device costs a handful of rows at the join, not millions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollworks.functions import (
    as_date, date_lit, day_window, epoch_day, epoch_seconds, month_start, norm_lower, norm_upper, ts_lit,
)
from tollworks.functions.dates import add_months
from tollworks.operators.joins import bounded_broadcast, latest_per_key
from tollworks.operators.ranking import top_n_per_group
from tollworks.sources.storage import (
    export_csv, path_exists, replace_partitions, write_table,
)
from tollworks.sources.tables import Tables
from tollworks.session import fresh_output_dir

DEFAULT_AS_OF = "2025-01-01"
WINDOW_DAYS = 30
NEVER_SCORED = dt.date(2000, 1, 1)

READ_COLUMNS = ["feed", "operator_id", "day", "plaza", "lane", "device_id", "outcome"]

# Outcome codes of a read.
READ_OK, READ_FAIL, UNCLASSIFIED = 0, 1, 2
# Manual-reason codes of the message feed: 6 counts as a read, 2 as a failed read.
REASON_READ, REASON_FAILED = 6, 2


# ---------------------------------------------------------------------------------------
# Classification of each feed
# ---------------------------------------------------------------------------------------

def message_outcome() -> Column:
    """0 if the tag was read (automatic, tag read, OCR or reason 6); 1 if all three flags
    are 0 and the reason is 2; otherwise 2 (unclassified).  A NULL reason matches neither."""
    a, t, o, r = F.col("automatic"), F.col("tag_read"), F.col("ocr"), F.col("manual_reason")
    return (F.when((a == 1) | (t == 1) | (o == 1) | (r == REASON_READ), F.lit(READ_OK))
            .when((a == 0) & (t == 0) & (o == 0) & (r == REASON_FAILED), F.lit(READ_FAIL))
            .otherwise(F.lit(UNCLASSIFIED)))


def file_outcome() -> Column:
    """1 if the passage status says the tag failed to read, else 0."""
    return F.when(F.col("passage_status") == 1, F.lit(READ_FAIL)).otherwise(F.lit(READ_OK))


def classify_message_reads(passages: DataFrame, as_of=None, days: int | None = WINDOW_DAYS,
                           first_sends_only: bool = True) -> DataFrame:
    """Message-feed passages of the window, one output row per input row.

    The window is on the passage time (UTC day of ``epoch_s``), never on the message
    time, so late messages count on their passage day.  ``days=None`` keeps all rows.
    """
    df = passages
    if first_sends_only:
        df = df.filter(F.col("resend_no") == 0)
    if days is not None:
        start, end = day_window(as_of or DEFAULT_AS_OF, days)
        df = df.filter((F.col("epoch_s") >= F.lit(epoch_seconds(start))) &
                       (F.col("epoch_s") < F.lit(epoch_seconds(end))))
    return df.select(
        "item_id", "operator_code", norm_upper("device_id").alias("device_id"), "plaza", "lane",
        epoch_day("epoch_s").alias("day"), message_outcome().alias("outcome"))


def classify_file_reads(details: DataFrame, as_of=None, days: int | None = WINDOW_DAYS) -> DataFrame:
    """Billable file-feed lines of the window (billing status neither 2 nor NULL)."""
    df = details.filter(F.col("billing_status") != 2)
    if days is not None:
        start, end = day_window(as_of or DEFAULT_AS_OF, days)
        df = df.filter((F.col("passed_at") >= ts_lit(start)) & (F.col("passed_at") < ts_lit(end)))
    return df.select(
        "detail_id", "operator_id", norm_upper("device_id").alias("device_id"), "plaza", "lane",
        F.to_date("passed_at").alias("day"), file_outcome().alias("outcome"))


def operator_codes(lanes: DataFrame) -> DataFrame:
    """Distinct (operator_code, operator_id) pairs, broadcast after a size check."""
    return bounded_broadcast(lanes.select("operator_code", "operator_id").distinct())


def unify_reads(message: DataFrame, file: DataFrame, lanes: DataFrame,
                keep_message_successes: bool = False) -> DataFrame:
    """Both feeds as one set of distinct scored reads.

    Message rows get their operator id from the lanes (NULL when the code is unknown).
    Unclassified reads, message successes (unless ``keep_message_successes``) and reads
    without a device are dropped.  Two passages equal in every output column count once.
    """
    msg = (message.join(operator_codes(lanes), on="operator_code", how="left")
           .select(F.lit("message").alias("feed"), "operator_id", "day", "plaza", "lane", "device_id",
                   "outcome"))
    if not keep_message_successes:
        msg = msg.filter(F.col("outcome") != READ_OK)
    fil = file.select(F.lit("file").alias("feed"), "operator_id", "day", "plaza", "lane", "device_id",
                      "outcome")
    both = msg.unionByName(fil)
    return both.filter((F.col("outcome") != UNCLASSIFIED) & F.col("device_id").isNotNull()).distinct()


def counted_reads(message: DataFrame, file: DataFrame, lanes: DataFrame) -> DataFrame:
    """Both feeds with one row per classified passage, for failure rates.

    Unlike :func:`unify_reads`, passages of one tag at one lane on one day each count; only
    redelivered copies of a message (same ``item_id``) count once.
    """
    columns = ["operator_id", "day", "plaza", "lane", "device_id", "outcome"]
    msg = message.dropDuplicates(["item_id"]).join(operator_codes(lanes), on="operator_code", how="left")
    both = msg.select(*columns).unionByName(file.select(*columns))
    return both.filter((F.col("outcome") != UNCLASSIFIED) & F.col("device_id").isNotNull())


# ---------------------------------------------------------------------------------------
# Subscriptions, segments and weights
# ---------------------------------------------------------------------------------------

def run_month(as_of) -> tuple[dt.date, dt.date]:
    """The calendar month of the day before the run date, as [first day, next first day)."""
    last_day = as_date(as_of) - dt.timedelta(days=1)
    first = last_day.replace(day=1)
    return first, add_months(first, 1)


def effective_segments(subs: DataFrame, active_base: DataFrame, as_of=None) -> DataFrame:
    """(subscription_id, segment): 'cobrand' when billed as co-brand in the run month,
    else the subscription's own segment, lower-cased and trimmed."""
    start, end = run_month(as_of or DEFAULT_AS_OF)
    cobrand = (active_base
               .filter((F.col("active_on") >= F.lit(start)) & (F.col("active_on") < F.lit(end)) &
                       (F.col("cobrand_billed") == 1))
               .select("subscription_id").distinct().withColumn("_cobrand", F.lit(True)))
    return (subs.select("subscription_id", "segment")
            .join(cobrand, on="subscription_id", how="left")
            .select("subscription_id",
                    F.when(F.col("_cobrand"), F.lit("cobrand")).otherwise(norm_lower("segment"))
                    .alias("segment")))


def active_subscriptions(subs: DataFrame, as_of=None) -> DataFrame:
    """Subscriptions not cancelled before the run date."""
    cut = ts_lit(as_of or DEFAULT_AS_OF)
    return subs.filter(F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= cut))


def score_weights(params: DataFrame) -> DataFrame:
    """Parameter rows keyed by normalised segment; a small, size-checked broadcast side."""
    return bounded_broadcast(params.withColumn("segment", norm_lower("segment")))


def device_weights(subs: DataFrame, active_base: DataFrame, params: DataFrame, as_of=None) -> DataFrame:
    """One row per device of an active subscription with its segment's weights.

    Devices are matched ignoring case and blanks.  Segments without parameters drop out,
    so their reads earn nothing.
    """
    active = active_subscriptions(subs, as_of).select("subscription_id", norm_upper("device_id").alias("device_id"))
    seg = effective_segments(subs, active_base, as_of)
    return (active.join(seg, on="subscription_id", how="inner")
            .join(score_weights(params), on="segment", how="inner")
            .select("device_id", "subscription_id", "segment", "message_fail", "message_ok",
                    "file_fail", "file_ok"))


def points_expr() -> Column:
    f, o = F.col("feed"), F.col("outcome")
    return (F.when((f == "message") & (o == READ_FAIL), F.col("message_fail"))
            .when((f == "message") & (o == READ_OK), F.col("message_ok"))
            .when((f == "file") & (o == READ_FAIL), F.col("file_fail"))
            .when((f == "file") & (o == READ_OK), F.col("file_ok")))


def score_daily(reads: DataFrame, weights: DataFrame) -> DataFrame:
    """Per device and day: raw sum of points and that sum floored at zero.

    Reads are counted per (device, day, feed, outcome) first, so the join with the
    device weights sees a few rows per device-day however busy the device is.
    """
    counted = reads.groupBy("device_id", "day", "feed", "outcome").agg(F.count(F.lit(1)).alias("_n"))
    scored = counted.join(weights.select("device_id", "message_fail", "message_ok", "file_fail", "file_ok"),
                          on="device_id", how="inner")
    raw = F.sum(points_expr().cast("long") * F.col("_n")).cast("long")
    return (scored.groupBy("device_id", "day").agg(raw.alias("raw_score"))
            .filter(F.col("raw_score").isNotNull())
            .withColumn("score", F.greatest(F.col("raw_score"), F.lit(0).cast("long"))))


def tag_state(subs: DataFrame, active_base: DataFrame, log: DataFrame, as_of=None) -> DataFrame:
    """Score state: every active subscription with the sum of its device's daily scores.

    New subscriptions start at 0 dated 2000-01-01.  Scores are derived from the daily log,
    so each day counts once whatever the number or order of runs.
    """
    per_device = log.groupBy("device_id").agg(F.sum("score").alias("_score"), F.max("day").alias("_last"))
    active = active_subscriptions(subs, as_of).drop("segment").withColumn("_dev", norm_upper("device_id"))
    seg = effective_segments(subs, active_base, as_of)
    return (active.join(seg, on="subscription_id", how="inner")
            .join(per_device, active["_dev"] == per_device["device_id"], "left")
            .select("subscription_id", "customer_id", "tag_id", active["device_id"], "segment",
                    F.coalesce(F.col("_score"), F.lit(0)).cast("long").alias("score"),
                    F.coalesce(F.col("_last"), F.lit(NEVER_SCORED)).alias("scored_on"),
                    "serial"))


def max_quota(params: DataFrame) -> int:
    row = params.agg(F.max("quota")).first()
    return int(row[0] or 0)


def quota_picks(scores: DataFrame, params: DataFrame) -> DataFrame:
    """Per segment: rank by score then subscription id (both descending) and keep ranks
    within the segment's quota whose score reaches its minimum."""
    weights = score_weights(params).select("segment", "quota", "min_score")
    ranked = top_n_per_group(
        scores.join(weights, on="segment", how="inner"), ["segment"],
        [F.col("score").desc(), F.col("subscription_id").desc()],
        limit_col="quota", max_limit=max_quota(params))
    return ranked.filter(F.col("score") >= F.col("min_score")).withColumn("rank", F.col("rank").cast("int"))


def top_of_segment(scores: DataFrame, segment: str, k: int = 1000, min_score: int | None = None) -> DataFrame:
    """The k highest scores of one segment (ties by subscription id, descending)."""
    df = scores.filter(norm_lower("segment") == F.lit(segment.strip().lower()))
    if min_score is not None:
        df = df.filter(F.col("score") >= F.lit(min_score))
    return df.orderBy(F.col("score").desc(), F.col("subscription_id").desc()).limit(k)


# ---------------------------------------------------------------------------------------
# Lane audit, older read selection, validation and quality
# ---------------------------------------------------------------------------------------

def lane_audit(reads: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Failures per lane yesterday against its daily mean of the past week (x100)."""
    start, end = day_window(as_of or DEFAULT_AS_OF, days)
    yesterday = end - dt.timedelta(days=1)
    fails = reads.filter((F.col("outcome") == READ_FAIL) & (F.col("day") >= F.lit(start)) &
                         (F.col("day") < F.lit(end)))
    agg = fails.groupBy("operator_id", "plaza", "lane").agg(
        F.count_if(F.col("day") == F.lit(yesterday)).alias("yesterday_failures"),
        F.count(F.lit(1)).alias("week_failures"))
    pct = F.when(F.col("week_failures") > 0,
                 F.col("yesterday_failures").cast("double") * 100.0 /
                 (F.col("week_failures").cast("double") / float(days)))
    return agg.withColumn("pct", pct)


def lane_rate_audit(reads: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Failure rate (failures over classified reads) per lane, yesterday and over the past
    week, beside the mean-ratio measure of :func:`lane_audit`.

    ``reads`` should keep message-feed successes, or message lanes would show only
    failures.  One row per lane with at least one read in the week; a rate is NULL when
    its period has no reads.
    """
    start, end = day_window(as_of or DEFAULT_AS_OF, days)
    yesterday = end - dt.timedelta(days=1)
    week = reads.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)) &
                        F.col("outcome").isin(READ_OK, READ_FAIL))
    on_yesterday = F.col("day") == F.lit(yesterday)
    failed = F.col("outcome") == READ_FAIL
    agg = week.groupBy("operator_id", "plaza", "lane").agg(
        F.count_if(on_yesterday).alias("yesterday_reads"), F.count_if(on_yesterday & failed).alias("yesterday_failures"),
        F.count(F.lit(1)).alias("week_reads"), F.count_if(failed).alias("week_failures"))

    def rate(f: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(f).cast("double") / F.col(n))

    pct = F.when(F.col("week_failures") > 0, F.col("yesterday_failures").cast("double") * 100.0 /
                 (F.col("week_failures").cast("double") / float(days)))
    return agg.select("operator_id", "plaza", "lane", "yesterday_reads", "yesterday_failures", "week_reads",
                      "week_failures", rate("yesterday_failures", "yesterday_reads").alias("yesterday_rate"),
                      rate("week_failures", "week_reads").alias("week_rate"), pct.alias("pct"))


def lane_rate_trend(reads: DataFrame, trail_days: int = 7) -> DataFrame:
    """Daily failure rate per lane with the pooled rate of the trailing ``trail_days``
    calendar days (failures over reads of the days present in that range).

    Reads are counted per lane and day first; the trailing window then runs over at most
    one row per lane and day, so its partitions are small whatever the feed volume.
    """
    failed = F.col("outcome") == READ_FAIL
    daily = (reads.filter(F.col("outcome").isin(READ_OK, READ_FAIL))
             .groupBy("operator_id", "plaza", "lane", "day")
             .agg(F.count(F.lit(1)).alias("reads"), F.count_if(failed).alias("failures")))
    trailing = (Window.partitionBy("operator_id", "plaza", "lane").orderBy(F.unix_date("day"))
                .rangeBetween(-(trail_days - 1), 0))
    return (daily
            .withColumn("failure_rate", F.col("failures") / F.col("reads"))
            .withColumn("trailing_reads", F.sum("reads").over(trailing))
            .withColumn("trailing_failures", F.sum("failures").over(trailing))
            .withColumn("trailing_rate", F.col("trailing_failures") / F.col("trailing_reads")))


def suppress_lanes(reads: DataFrame, audit: DataFrame, as_of=None, threshold: float = 60.0) -> DataFrame:
    """Drop every read of an audited lane on the audited day when its percentage reaches
    the threshold.  A NULL percentage removes nothing."""
    day = as_date(as_of or DEFAULT_AS_OF) - dt.timedelta(days=1)
    bad = bounded_broadcast(audit.filter(F.col("pct") >= F.lit(float(threshold)))
                            .select("operator_id", "plaza", "lane"))
    cond = ((reads["operator_id"].eqNullSafe(bad["operator_id"])) & (reads["plaza"] == bad["plaza"]) &
            (reads["lane"] == bad["lane"]) & (reads["day"] == F.lit(day)))
    return reads.join(bad, cond, "left_anti")


def latest_resends(passages: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Older read selection: per operator passage, its highest resend in the window
    (ties: greatest item id).  One aggregation, partially combined per map task."""
    start, end = day_window(as_of or DEFAULT_AS_OF, days)
    df = passages.filter((F.col("epoch_s") >= F.lit(epoch_seconds(start))) &
                         (F.col("epoch_s") < F.lit(epoch_seconds(end))))
    df = df.select("operator_code", "operator_passage_id", "resend_no", "item_id",
                   norm_upper("device_id").alias("device_id"), epoch_day("epoch_s").alias("day"),
                   message_outcome().alias("outcome"))
    return latest_per_key(df, ["operator_code", "operator_passage_id"], ["resend_no", "item_id"],
                          ["device_id", "day", "outcome"])


LATE_DAYS = 7
COPY_CHUNK = 100_000
# Partition values of the validated feeds.
CLEAN, QUARANTINE = "clean", "quarantine"


def _late_message() -> Column:
    passage_ts = F.expr("timestampadd(SECOND, epoch_s, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return F.col("created_at") > passage_ts + F.expr(f"INTERVAL {LATE_DAYS} DAYS")


def _bad_flag(c: str) -> Column:
    return F.coalesce(~F.col(c).isin(0, 1), F.lit(True))


def _blank_device() -> Column:
    return F.col("device_id").isNull() | (F.trim(F.col("device_id")) == "")


def flag_message_rows(passages: DataFrame) -> DataFrame:
    """Every message row (copies included) with a quarantine reason or NULL.

    Identical rows are grouped first; the first copy of each set keeps its own verdict
    and the others become 'duplicate'.  Sets of up to ``COPY_CHUNK`` copies are expanded
    where they were grouped; only larger sets are cut into chunks and spread over tasks
    by a shuffle of those few rows, so a flood of redeliveries never lands in one task
    and ordinary rows are shuffled once.
    """
    cols = passages.columns
    grouped = passages.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = (F.when(_blank_device(), "null_device")
             .when(_bad_flag("automatic") | _bad_flag("tag_read") | _bad_flag("ocr"), "bad_flag")
             .when(_late_message(), "late"))
    rest = (F.when(_blank_device(), "null_device")
            .when(_bad_flag("automatic") | _bad_flag("tag_read") | _bad_flag("ocr"), "bad_flag")
            .otherwise(F.lit("duplicate")))
    verdicts = grouped.withColumn("_first", first).withColumn("_rest", rest)
    zero = F.lit(0).cast("long")

    small = (verdicts.filter(F.col("_copies") <= COPY_CHUNK)
             .withColumn("_copy", F.explode(F.sequence(zero, F.col("_copies") - 1))))
    chunks = F.sequence(zero, ((F.col("_copies") - 1) / COPY_CHUNK).cast("long"))
    lo = F.col("_chunk") * COPY_CHUNK
    hi = F.least(F.col("_copies"), lo + COPY_CHUNK) - 1
    large = (verdicts.filter(F.col("_copies") > COPY_CHUNK)
             .withColumn("_chunk", F.explode(chunks))
             .repartition("item_id", "_chunk")
             .withColumn("_copy", F.explode(F.sequence(lo, hi)))
             .drop("_chunk"))
    rows = small.unionByName(large)
    reason = F.when(F.col("_copy") == 0, F.col("_first")).otherwise(F.col("_rest"))
    return rows.select(*cols, reason.alias("reason"))


def flag_file_rows(details: DataFrame) -> DataFrame:
    late = F.col("received_at") > F.col("passed_at") + F.expr(f"INTERVAL {LATE_DAYS} DAYS")
    reason = (F.when(_blank_device(), "null_device")
              .when(F.col("passage_status").isNull(), "bad_flag")
              .when(late, "late"))
    return details.withColumn("reason", reason)


def validation_report(flagged_messages: DataFrame, flagged_files: DataFrame) -> DataFrame:
    return (flagged_messages.select(F.lit("message").alias("feed"), F.col("item_id").alias("id"), "reason")
            .unionByName(flagged_files.select(F.lit("file").alias("feed"), F.col("detail_id").alias("id"),
                                              "reason")))


def scorable(flagged: DataFrame) -> DataFrame:
    """Rows that may be scored: clean ones and late ones (late is a flag, not a reject)."""
    return flagged.filter(F.col("reason").isNull() | (F.col("reason") == "late")).drop("reason")


def monthly_read_quality(passages: DataFrame, details: DataFrame, lanes: DataFrame) -> DataFrame:
    """Failure rate per (operator, feed, passage month) over the whole tables."""
    msg = (classify_message_reads(passages, days=None).dropDuplicates(["item_id"])
           .join(operator_codes(lanes), on="operator_code", how="left")
           .select("operator_id", F.lit("message").alias("feed"), "day", "outcome"))
    fil = classify_file_reads(details, days=None).select("operator_id", F.lit("file").alias("feed"), "day",
                                                         "outcome")
    both = msg.unionByName(fil).withColumn("month", month_start("day"))
    agg = both.groupBy("operator_id", "feed", "month").agg(
        F.count_if(F.col("outcome").isin(READ_OK, READ_FAIL)).alias("reads"),
        F.count_if(F.col("outcome") == READ_FAIL).alias("failures"))
    return agg.withColumn("rate", F.try_divide(F.col("failures").cast("double"), F.col("reads").cast("double")))


# ---------------------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------------------

def _reads(t: Tables, as_of, days: int = WINDOW_DAYS, passages=None, details=None) -> DataFrame:
    msg = classify_message_reads(passages if passages is not None else t.message_passages, as_of, days)
    fil = classify_file_reads(details if details is not None else t.file_details, as_of, days)
    return unify_reads(msg, fil, t.lanes)


def _log(t: Tables, as_of, reads: DataFrame | None = None) -> DataFrame:
    reads = reads if reads is not None else _reads(t, as_of)
    return score_daily(reads, device_weights(t.subscriptions, t.active_base, t.score_params, as_of))


def message_feed_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-sent message passages of the 30-day window, classified; one row per item."""
    t = Tables(spark, root)
    return classify_message_reads(t.message_passages, as_of).dropDuplicates(["item_id"])


def file_feed_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billable file-feed lines of the 30-day window, classified."""
    return classify_file_reads(Tables(spark, root).file_details, as_of)


def unified_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct scored reads of both feeds with resolved operator ids."""
    return _reads(Tables(spark, root), as_of)


def latest_resend_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Highest resend of each operator passage within the last 60 days."""
    return latest_resends(Tables(spark, root).message_passages, as_of)


def effective_segment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment of each subscription for the run month."""
    t = Tables(spark, root)
    return effective_segments(t.subscriptions, t.active_base, as_of)


def faulty_lane_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lanes whose failures yesterday stand above their daily mean of the past week."""
    return lane_audit(_reads(Tables(spark, root), as_of), as_of)


def lane_failure_rate_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Failure rates per lane, yesterday and over the past week, with message successes
    counted as reads."""
    t = Tables(spark, root)
    reads = counted_reads(classify_message_reads(t.message_passages, as_of, days),
                          classify_file_reads(t.file_details, as_of, days), t.lanes)
    return lane_rate_audit(reads, as_of, days)


def lane_failure_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = WINDOW_DAYS,
                       trail_days: int = 7) -> DataFrame:
    """Daily failure rate per lane over the scoring window, with a trailing weekly rate,
    so a sudden fault can be told from a slow decline."""
    t = Tables(spark, root)
    reads = counted_reads(classify_message_reads(t.message_passages, as_of, days),
                          classify_file_reads(t.file_details, as_of, days), t.lanes)
    return lane_rate_trend(reads, trail_days)


def lane_suppressed_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, threshold: float = 60.0) -> DataFrame:
    """Unified reads without the audited day's reads of lanes at or above the threshold."""
    reads = _reads(Tables(spark, root), as_of)
    return suppress_lanes(reads, lane_audit(reads, as_of), as_of, threshold)


def daily_score_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per device and day: raw points and points floored at zero."""
    return _log(Tables(spark, root), as_of)


def tag_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score state of every active subscription over the window."""
    t = Tables(spark, root)
    state = tag_state(t.subscriptions, t.active_base, _log(t, as_of), as_of)
    return state.drop("serial")


def quota_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per segment, the ranked subscriptions within quota and at or above the minimum."""
    t = Tables(spark, root)
    state = tag_state(t.subscriptions, t.active_base, _log(t, as_of), as_of)
    return quota_picks(state, t.score_params).select("segment", "subscription_id", "tag_id", "score", "rank")


def replacement_batch_top(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, segment: str = "retail",
                          k: int = 1000, min_score: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The live batch: top k tags of one segment, numbered as the next batch, exported as CSV."""
    t = Tables(spark, root)
    state = tag_state(t.subscriptions, t.active_base, _log(t, as_of), as_of)
    out_dir = out_dir or fresh_output_dir(spark, "replacement_batch_top")
    history = out_dir + "/batches"
    batch_no = next_batch_no(spark, history, as_of)
    top = (top_of_segment(state, segment, k, min_score)
           .select("subscription_id", "tag_id", "serial", "segment", "score",
                   F.lit(batch_no).cast("int").alias("batch_no"), date_lit(as_of).alias("batch_date")))
    replace_partitions(top, history, ["batch_date"])
    batch = (spark.read.schema(top.schema).parquet(history).filter(F.col("batch_date") == F.lit(as_date(as_of)))
             .select("subscription_id", "tag_id", "serial", "segment", "score",
                     F.col("batch_date").cast("date").alias("batch_date"),
                     F.col("batch_no").cast("int").alias("batch_no")))
    export_csv(batch.orderBy(F.col("score").desc(), F.col("subscription_id").desc()), out_dir + "/export",
               single_file=True)
    return batch


def next_batch_no(spark: SparkSession, history: str, as_of) -> int:
    """Previous batch number plus one, ignoring a batch already written for this run date
    (so a rerun gets the same number)."""
    if not path_exists(spark, history):
        return 1
    prev = (spark.read.schema("batch_no int, batch_date date").parquet(history)
            .filter(F.col("batch_date") != F.lit(as_date(as_of)))
            .agg(F.max("batch_no")).first()[0])
    return int(prev or 0) + 1


def passage_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw passage row of both feeds with its quarantine reason (NULL when clean)."""
    t = Tables(spark, root)
    return validation_report(flag_message_rows(t.message_passages), flag_file_rows(t.file_details))


def operator_read_quality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly failure rates per road operator and feed."""
    t = Tables(spark, root)
    return monthly_read_quality(t.message_passages, t.file_details, t.lanes)


def tag_replacement_batch_job(spark: SparkSession, root: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly job: validate both feeds, score the window, pick the batch, store everything.

    Writes under ``out_dir``: ``validated/<feed>/`` with every row of both feeds
    partitioned by ``status`` (clean or quarantine), the daily score log partitioned by
    day (only the window's days are replaced), the score state, the batch history
    partitioned by batch date, and the batch as one CSV with a header.  Each feed is
    validated in one pass and scored from the clean partition of what was stored.
    """
    t = Tables(spark, root)
    ok = F.col("reason").isNull() | (F.col("reason") == "late")
    schemas = {}
    for name, flagged in (("message_passages", flag_message_rows(t.message_passages)),
                          ("file_details", flag_file_rows(t.file_details))):
        status = F.when(ok, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
        validated = flagged.withColumn("status", status)
        schemas[name] = validated.schema
        write_table(validated, f"{out_dir}/validated/{name}", partition_by=["status"])

    def clean(name: str) -> DataFrame:
        # The declared schema keeps an empty feed readable (no partition folder at all).
        stored = spark.read.schema(schemas[name]).parquet(f"{out_dir}/validated/{name}")
        return stored.filter(F.col("status") == CLEAN).drop("status", "reason")

    log = _log(t, as_of, _reads(t, as_of, passages=clean("message_passages"), details=clean("file_details")))
    start, end = day_window(as_of, WINDOW_DAYS)
    replace_log_days(log, out_dir + "/score_log", [start + dt.timedelta(days=i) for i in range((end - start).days)])
    stored_log = (read_score_log(spark, out_dir + "/score_log")
                  .filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))))
    state = tag_state(t.subscriptions, t.active_base, stored_log, as_of)
    write_table(state, out_dir + "/score_state")

    state = spark.read.parquet(out_dir + "/score_state")
    batch_no = next_batch_no(spark, out_dir + "/batches", as_of)
    picks = quota_picks(state, t.score_params).select(
        "subscription_id", "tag_id", "serial", "segment", "score", "rank",
        F.lit(batch_no).cast("int").alias("batch_no"), date_lit(as_of).alias("batch_date"))
    replace_partitions(picks, out_dir + "/batches", ["batch_date"])
    batch = (spark.read.schema(picks.schema).parquet(out_dir + "/batches")
             .filter(F.col("batch_date") == F.lit(as_date(as_of)))
             .select("subscription_id", "tag_id", "serial", "segment", "score",
                     F.col("rank").cast("int").alias("rank"), F.col("batch_no").cast("int").alias("batch_no"),
                     F.col("batch_date").cast("date").alias("batch_date")))
    export_csv(batch.orderBy("segment", "rank"), out_dir + "/export", single_file=True)
    return batch


def tag_replacement_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The monthly replacement job, writing into a fresh folder of this session's output."""
    return tag_replacement_batch_job(spark, root, fresh_output_dir(spark, "tag_replacement_batch"), as_of)


def score_days(t: Tables, days: list, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily score log rows of the given passage days only (for daily runs and backfills)."""
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        raise ValueError("no days to compute")
    lo, hi = wanted[0], wanted[-1] + dt.timedelta(days=1)
    msg = t.message_passages.filter((F.col("epoch_s") >= F.lit(epoch_seconds(lo))) &
                                    (F.col("epoch_s") < F.lit(epoch_seconds(hi))))
    fil = t.file_details.filter((F.col("passed_at") >= ts_lit(lo)) & (F.col("passed_at") < ts_lit(hi)))
    reads = _reads(t, as_of, passages=msg, details=fil)
    reads = reads.filter(F.col("day").isin(*[F.lit(d) for d in wanted]))
    start, end = day_window(as_of, WINDOW_DAYS)
    reads = reads.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    return _log(t, as_of, reads)


def run_daily_increment(spark: SparkSession, root: str, log_path: str, days: list, as_of=DEFAULT_AS_OF) -> None:
    """Recompute the given days and replace exactly those day partitions of the log."""
    replace_log_days(score_days(Tables(spark, root), days, as_of), log_path, days)


def replace_log_days(log: DataFrame, log_path: str, days: list) -> None:
    """Replace the partitions of ``days``, also of those that have no rows any more.

    Each day gets one row without a device, so that its partition is always written anew;
    :func:`read_score_log` leaves these rows out.
    """
    marks = log.sparkSession.createDataFrame([(as_date(d),) for d in days], "day date")
    replace_partitions(log.unionByName(marks, allowMissingColumns=True), log_path, ["day"])


def read_score_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select(
        "device_id", F.col("day").cast("date").alias("day"), "raw_score", "score").filter("device_id IS NOT NULL")


def daily_score_increment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: list | None = None) -> DataFrame:
    """Daily runs into an empty log, one call per day of the window, then the final log.

    Each call replaces only its own day partition, so reruns and backfills give the same
    log as one run over the whole window.
    """
    log_path = fresh_output_dir(spark, "daily_score_increment") + "/score_log"
    start, end = day_window(as_of, WINDOW_DAYS)
    all_days = days or [start + dt.timedelta(days=i) for i in range((end - start).days)]
    run_daily_increment(spark, root, log_path, all_days, as_of)
    return read_score_log(spark, log_path)


EMPTY_LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("raw_score", T.LongType()), T.StructField("score", T.LongType())])
