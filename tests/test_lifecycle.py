"""Lifecycle reports against their SQL statements and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tollworks.functions import day_boundaries, month_boundaries, year_boundaries
from tollworks.plans import lifecycle, reference_sql

SQL = reference_sql()

QUERIES = {
    "direct_snapshot": lifecycle.direct_snapshot,
    "partner_snapshot": lifecycle.partner_snapshot,
    "migration_panel": lifecycle.migration_panel,
    "migration_paths": lifecycle.migration_paths,
    "segment_migration_matrix": lifecycle.segment_migration_matrix,
    "migration_study": lifecycle.migration_study,
    "subscription_lifetime": lifecycle.subscription_lifetime,
    "lifetime_cohorts": lifecycle.lifetime_cohorts,
    "lifetime_summary": lifecycle.lifetime_summary,
    "lifetime_summary_weighted": lifecycle.lifetime_summary_weighted,
    "dispute_summary": lifecycle.dispute_summary,
    "operator_dispute_rates": lifecycle.operator_dispute_rates,
}


def test_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 31), dt.date(2023, 1, 1)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1))],
                               "a date, b date")
    got = df.select(day_boundaries("a", "b"), month_boundaries("a", "b"), year_boundaries("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1), (1, 1, 0)]


def test_one_pair_keeps_person(spark):
    m = dt.date(2024, 7, 1)
    ab = spark.createDataFrame([(m, 1, "retail", None), (m, 2, "retail", None), (m, 3, "retail", None),
                                (m, 4, "fleet", None)],
                               "active_on date, subscription_id long, segment string, cobrand_billed int")
    subs = spark.createDataFrame([(1, "111", None), (2, "111", None), (3, "222", None), (4, "222", None)],
                                 "subscription_id long, tax_id string, cancelled_at timestamp_ntz")
    got = [r.tax_key for r in lifecycle.direct_snapshots(ab, subs).collect()]
    assert got == ["111"]


def test_paths_multiply_for_two_segments(spark):
    m1, m2 = dt.date(2024, 7, 1), dt.date(2024, 8, 1)
    panel = spark.createDataFrame([("k", m1, "retail"), ("k", m1, "partner"), ("k", m2, None)],
                                  "tax_key string, month date, segment string")
    got = {r.path: (r.people, r.path_rows) for r in lifecycle.paths_of(panel).collect()}
    assert got == {"partner > none": (1, 1), "retail > none": (1, 1)}


def test_weighted_summary_equals_repeated_rows(spark):
    cohorts = spark.createDataFrame(
        [("Gold", 3, 2), ("gold ", 7, 1), ("gold", 10, 4), ("silver", 5, 1), (None, 1, 3)],
        "sub_segment string, months int, subscriptions long")
    got = {r.product: r for r in lifecycle.weighted_summary_of(cohorts).collect()}
    # gold repeated: 3, 3, 7, 10, 10, 10, 10
    gold = [3, 3, 7, 10, 10, 10, 10]
    mean = sum(gold) / 7
    assert got["gold"].subscriptions == 7
    assert got["gold"].mean == pytest.approx(mean)
    assert got["gold"].stddev == pytest.approx((sum((x - mean) ** 2 for x in gold) / 6) ** 0.5)
    assert (got["gold"].p25, got["gold"].p50, got["gold"].p75) == (5.0, 10.0, 10.0)
    assert got["silver"].stddev is None and got["silver"].p50 == 5.0
    assert got[None].subscriptions == 3 and got[None].p75 == 1.0


def test_matrix_counts_moves_and_absence(spark):
    m1, m2, m3 = dt.date(2024, 7, 1), dt.date(2024, 8, 1), dt.date(2024, 9, 1)
    panel = spark.createDataFrame(
        [("a", m1, "retail"), ("a", m2, "fleet"), ("a", m3, None),
         ("b", m1, "retail"), ("b", m2, "retail"), ("b", m3, "retail")],
        "tax_key string, month date, segment string")
    got = {(r.from_month, r.from_segment, r.to_segment): (r.people, r.share)
           for r in lifecycle.transitions_of(panel, [m1, m2, m3]).collect()}
    assert got == {(m1, "retail", "fleet"): (1, 0.5), (m1, "retail", "retail"): (1, 0.5),
                   (m2, "fleet", "none"): (1, 1.0), (m2, "retail", "retail"): (1, 1.0)}
