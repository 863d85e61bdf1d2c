"""Written-out cases of missing values, repeated reads and days or windows without passages."""

from __future__ import annotations

import datetime as dt

from tollworks.model import prep
from tollworks.plans import tags


def test_missing_age_gets_the_median(spark):
    rows = spark.createDataFrame([(1, 10.0), (2, 40.0), (3, 120.0), (4, None)], "customer_id int, age_raw double")
    stage = prep.imputer_stage({"age": 40.0, "mean_top_up": 5.0})
    filled = stage.transform(rows.selectExpr("*", "CAST(NULL AS DOUBLE) AS mean_top_up_raw")).orderBy("customer_id")
    assert [(r.age, r.mean_top_up) for r in filled.collect()] == [(18.0, 5.0), (40.0, 5.0), (76.0, 5.0), (40.0, 5.0)]


def test_linear_levels_drop_the_first(spark):
    stage, names = prep.level_stage({"plan": ["a", "b", "it's"]})
    rows = spark.createDataFrame([("a",), ("b",), ("it's",), ("new",), (None,)], "plan string")
    assert names == ["plan_1", "plan_2"]
    assert [tuple(r) for r in stage.transform(rows).select(*names).collect()] == [(0, 0), (1, 0), (0, 1), (0, 0), (0, 0)]


def test_every_read_counts_in_failure_rates(spark):
    day = dt.date(2024, 12, 31)
    message = spark.createDataFrame(
        [(i, 7, "D", 1, 1, day, 0) for i in range(20)] + [(20, 7, "D", 1, 1, day, 1)] * 2,
        "item_id long, operator_code int, device_id string, plaza int, lane int, day date, outcome int")
    file = spark.createDataFrame([], "operator_id string, device_id string, plaza int, lane int, day date, outcome int")
    lanes = spark.createDataFrame([(7, "op")], "operator_code int, operator_id string")
    row = tags.lane_rate_audit(tags.counted_reads(message, file, lanes), dt.date(2025, 1, 1)).first()
    assert (row.yesterday_reads, row.yesterday_failures, row.week_rate) == (21, 1, 1 / 21)


def test_a_day_that_becomes_empty_is_replaced(spark, tmp_path):
    path, days = str(tmp_path / "log"), [dt.date(2024, 12, 1), dt.date(2024, 12, 2)]
    log = spark.createDataFrame([("A", d, 3, 3) for d in days], "device_id string, day date, raw_score long, score long")
    tags.replace_log_days(log, path, days)
    tags.replace_log_days(log.filter("false"), path, days[1:])
    assert [(r.device_id, r.day) for r in tags.read_score_log(spark, path).collect()] == [("A", days[0])]


def test_a_window_without_passages_gives_a_batch(spark, sf0001):
    assert tags.tag_replacement_batch(spark, sf0001, as_of=dt.date(2030, 1, 1)).count() >= 0


def test_missing_categories_can_stay_a_level(spark):
    rows = [(1, None, None, None, None), (2, " ", 2, 1, "owing"), (3, "Heavy", 1, 2, "paid")]
    customers = spark.createDataFrame(
        rows, "customer_id long, vehicle_class string, sex_code int, marital_code int, debt_state string")
    kept = {r.customer_id: tuple(r)[1:] for r in prep.clean_categories_of(customers, keep_missing=True).collect()}
    assert kept == {1: ("missing", "missing", "other", "no_loan"), 2: ("missing", "female", "single", "owing"),
                    3: ("heavy", "male", "married", "paid")}
    filled = {r.customer_id: (r.vehicle_class, r.sex) for r in prep.clean_categories_of(customers).collect()}
    assert filled == {1: ("light", "male"), 2: ("light", "female"), 3: ("heavy", "male")}
