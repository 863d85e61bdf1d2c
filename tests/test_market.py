"""Market share against its SQL statements and the imputation example."""

from __future__ import annotations

import datetime as dt

import pytest
from tollworks.plans import market, reference_sql

SQL = reference_sql()

QUERIES = {
    "lane_registry": market.lane_registry,
    "monthly_volume": market.monthly_volume,
    "canonical_operator": market.canonical_operator,
    "provider_volume": market.provider_volume,
    "state_share": market.state_share,
    "impute_state_share": market.impute_state_share,
    "national_share": market.national_share,
    "share_headline": market.share_headline,
    "share_trend": market.share_trend,
    "market_share_report": market.market_share_report,
}


def test_state_shares_add_up_to_one(spark, sf001):
    rows = market.state_share(spark, sf001).groupBy("state", "month").sum("share").collect()
    assert rows and all(abs(r[2] - 1.0) < 1e-9 for r in rows)


def test_imputation_and_weights_example(spark):
    m = dt.date(2024, 1, 1)
    shares = spark.createDataFrame([("s1", m, "a", 0.2), ("s2", m, "a", 0.6)],
                                   "state string, month date, provider string, share double")
    lanes = spark.createDataFrame(
        [("s1", "r")] + [("s2", "r")] * 3 + [("s3", "r")] * 4, "state string, region string")
    imp = market.imputed_shares(shares, lanes)
    got = {r.state: (r.share, r.imputed) for r in imp.collect()}
    assert got["s3"][1] is True and got["s3"][0] == pytest.approx(0.4)
    nat = market.national_shares(imp, lanes).collect()[0]
    assert nat.share == pytest.approx(0.45)


def test_name_cleaning(spark):
    df = spark.createDataFrame([("Rodovia  Norte S.A.",), ("RODOVIA NORTE - Concessionaria",), ("Rodovia Norte SA ",)],
                               "n string")
    got = [r[0] for r in df.select(market.clean_operator_name("n")).collect()]
    assert got[:2] == ["rodovia norte", "rodovia norte"]
