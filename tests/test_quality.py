"""Profiling queries against their SQL statements and small built cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tollworks.operators import profiling
from tollworks.plans import quality, reference_sql

SQL = reference_sql()

QUERIES = {
    "null_profile": quality.null_profile,
    "key_profile": quality.key_profile,
    "duplicate_keys": quality.duplicate_keys,
    "describe_columns": quality.describe_columns,
    "value_counts": quality.value_counts,
    "value_histogram": quality.value_histogram,
    "date_range_profile": quality.date_range_profile,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", ["duplicate_keys", "describe_columns", "key_profile"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), SQL[name], odd)


def test_histogram_upper_edge_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (9.99,), (10.0,), (300.0,), (300.01,), (-1.0,), (None,)], "x double")
    got = {r.bin: r.rows for r in profiling.histogram(df, "x", 0.0, 300.0, 10.0).collect()}
    assert got == {0: 2, 1: 1, 29: 1}


def test_column_report_on_built_rows(spark):
    df = spark.createDataFrame([(1, "b", True), (2, None, False), (2, "a", None)], "k long, s string, f boolean")
    rep = {r.column: r for r in profiling.column_report(df).collect()}
    assert (rep["k"].distinct_values, rep["k"].min_value, rep["k"].max_value) == (2, "1", "2")
    assert (rep["s"].nulls, rep["s"].min_value, rep["s"].max_value) == (1, "a", "b")
    assert (rep["f"].min_value, rep["f"].max_value) == ("false", "true")


def test_feature_quality_report_covers_every_column(spark, sf001):
    from tollworks.plans import credit
    rep = quality.feature_quality_report(spark, sf001)
    assert sorted(r.column for r in rep.collect()) == sorted(credit.FEATURE_COLS)
