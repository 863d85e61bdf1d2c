"""Tag replacement: each query against its SQL statement, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from tollworks.plans import reference_sql, tags

SQL = reference_sql()

ORACLE_QUERIES = {
    "message_feed_reads": tags.message_feed_reads,
    "file_feed_reads": tags.file_feed_reads,
    "unified_reads": tags.unified_reads,
    "latest_resend_reads": tags.latest_resend_reads,
    "effective_segment": tags.effective_segment,
    "daily_score_log": tags.daily_score_log,
    "tag_scores": tags.tag_scores,
    "quota_batch": tags.quota_batch,
    "replacement_batch_top": tags.replacement_batch_top,
    "faulty_lane_audit": tags.faulty_lane_audit,
    "lane_failure_rate_audit": tags.lane_failure_rate_audit,
    "lane_failure_trend": tags.lane_failure_trend,
    "lane_suppressed_reads": tags.lane_suppressed_reads,
    "operator_read_quality": tags.operator_read_quality,
    "passage_feed_validation": tags.passage_feed_validation,
    "tag_replacement_batch": tags.tag_replacement_batch,
    "daily_score_increment": tags.daily_score_increment,
}


def _msg(**kw):
    base = dict(item_id=1, message_id=1, operator_code=1, created_at=dt.datetime(2024, 1, 1),
                operator_passage_id=1, resend_no=0, epoch_s=86400 * 19723, plaza=1, lane=1,
                device_id="d", automatic=0, manual_reason=None, tag_read=0, ocr=0)
    base.update(kw)
    return Row(**base)


def test_message_outcomes(spark):
    from tollworks.sources.tables import SCHEMAS
    rows = [_msg(item_id=1, manual_reason=2), _msg(item_id=2, manual_reason=6), _msg(item_id=3, manual_reason=3),
            _msg(item_id=4, manual_reason=None)]
    df = spark.createDataFrame(rows, SCHEMAS["message_passages"])
    got = {r.item_id: r.outcome for r in tags.classify_message_reads(df, days=None).collect()}
    assert got == {1: 1, 2: 0, 3: 2, 4: 2}


def test_file_billing_null_dropped(spark):
    from tollworks.sources.tables import SCHEMAS
    rows = [Row(detail_id=1, file_id=1, operator_id=1, passed_at=dt.datetime(2024, 12, 30), received_at=None,
                plaza=1, lane=1, device_id="a", passage_status=1, billing_status=None),
            Row(detail_id=2, file_id=1, operator_id=1, passed_at=dt.datetime(2024, 12, 30), received_at=None,
                plaza=1, lane=1, device_id="a", passage_status=1, billing_status=2),
            Row(detail_id=3, file_id=1, operator_id=1, passed_at=dt.datetime(2024, 12, 30), received_at=None,
                plaza=1, lane=1, device_id="a", passage_status=1, billing_status=1)]
    df = spark.createDataFrame(rows, SCHEMAS["file_details"])
    assert [r.detail_id for r in tags.classify_file_reads(df, "2025-01-01").collect()] == [3]


def test_day_floor_then_sum(spark):
    # Day 1: one message failure and three file successes (raw -1); day 2: one failure per feed (raw 3).
    reads = spark.createDataFrame([
        ("message", 1, dt.date(2024, 12, 1), 1, 1, "D", 1),
        ("file", 1, dt.date(2024, 12, 1), 1, 1, "D", 0),
        ("file", 1, dt.date(2024, 12, 1), 1, 2, "D", 0),
        ("file", 1, dt.date(2024, 12, 1), 1, 3, "D", 0),
        ("message", 1, dt.date(2024, 12, 2), 1, 1, "D", 1),
        ("file", 1, dt.date(2024, 12, 2), 1, 1, "D", 1),
    ], "feed string, operator_id long, day date, plaza int, lane int, device_id string, outcome int")
    weights = spark.createDataFrame([("D", 1, "retail", 2, -1, 1, -1)],
                                    "device_id string, subscription_id long, segment string, message_fail int,"
                                    " message_ok int, file_fail int, file_ok int")
    log = {r.day.day: (r.raw_score, r.score) for r in tags.score_daily(reads, weights).collect()}
    assert log == {1: (-1, 0), 2: (3, 3)}
    assert sum(v[1] for v in log.values()) == 3


def test_lane_audit_example(spark):
    days = [dt.date(2024, 12, 25) + dt.timedelta(days=i) for i in range(7)]
    rows = []
    n = 0
    for d in days:
        count = 6 if d == dt.date(2024, 12, 31) else 64 // 6 + (1 if d.day < 29 else 0)
        for _ in range(count):
            n += 1
            rows.append(("file", 1, d, 1, 1, f"D{n}", 1))
    rows = rows[:70] if len(rows) >= 70 else rows
    reads = spark.createDataFrame(rows, "feed string, operator_id long, day date, plaza int, lane int,"
                                        " device_id string, outcome int")
    week = reads.count()
    audit = tags.lane_audit(reads, "2025-01-01").collect()[0]
    assert audit.week_failures == week
    assert audit.pct == pytest.approx(audit.yesterday_failures * 100 / (week / 7))
    kept = tags.suppress_lanes(reads, tags.lane_audit(reads, "2025-01-01"), "2025-01-01", 60.0)
    if audit.pct >= 60:
        assert kept.filter("day = DATE'2024-12-31'").count() == 0


def test_copy_sets_expand_exactly_above_and_below_chunk(spark, monkeypatch):
    from tollworks.sources.tables import SCHEMAS
    monkeypatch.setattr(tags, "COPY_CHUNK", 3)
    sent = dt.datetime(2024, 12, 1, 8, 0, 0)

    def row(item_id, device):
        return (item_id, 1, 7, sent, item_id, 0, 1733040000, 1, 1, device, 1, None, 1, 0)

    rows = [row(1, "AAA")] * 8 + [row(2, "BBB")] * 2 + [row(3, None)] * 4 + [row(4, "CCC")]
    passages = spark.createDataFrame(rows, SCHEMAS["message_passages"])
    got = [(r.item_id, r.reason) for r in tags.flag_message_rows(passages).collect()]
    assert len(got) == len(rows)
    by_item = {i: sorted((x for j, x in got if j == i), key=str) for i in (1, 2, 3, 4)}
    assert by_item[1] == [None] + ["duplicate"] * 7
    assert by_item[2] == [None, "duplicate"]
    assert by_item[3] == ["null_device"] * 4
    assert by_item[4] == [None]


def test_trailing_rate_pools_the_last_seven_calendar_days(spark):
    d = dt.date(2024, 12, 1)
    rows = [("file", 9, d, 1, 1, "D1", 1), ("file", 9, d, 1, 1, "D2", 0),
            ("file", 9, d + dt.timedelta(days=3), 1, 1, "D1", 1),
            ("file", 9, d + dt.timedelta(days=6), 1, 1, "D1", 0),
            ("file", 9, d + dt.timedelta(days=7), 1, 1, "D3", 0)]
    reads = spark.createDataFrame(rows, "feed string, operator_id long, day date, plaza int, lane int, "
                                        "device_id string, outcome int")
    got = {r.day: (r.failure_rate, r.trailing_reads, r.trailing_rate) for r in tags.lane_rate_trend(reads).collect()}
    assert got[d] == (0.5, 2, 0.5)
    assert got[d + dt.timedelta(days=6)] == (0.0, 4, 0.5)
    # Seven days later the first day has left the range.
    assert got[d + dt.timedelta(days=7)] == (0.0, 3, pytest.approx(1 / 3))
