"""Payer scorecard against its SQL statements and the band edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tollworks.plans import reference_sql, scorecard
from tollworks.sources.tables import SCHEMAS

SQL = reference_sql()

QUERIES = {
    "scorecard_inputs": scorecard.scorecard_inputs,
    "band_points": scorecard.band_points,
    "payer_score": scorecard.payer_score,
    "payer_scorecard": scorecard.payer_scorecard,
    "score_distribution": scorecard.score_distribution,
    "scorecard_band_shares": scorecard.scorecard_band_shares,
    "trimmed_quartiles": scorecard.trimmed_quartiles,
}


def _metrics(spark, rows):
    full = [(m, sid, status, Decimal(b), Decimal(c), err, 0, 0, 0, 0, 0, 0, 0, 0)
            for m, sid, status, b, c, err in rows]
    return spark.createDataFrame(full, SCHEMAS["monthly_metrics"])


def test_top_up_error_bands(spark):
    rows = [(dt.date(2024, 10, 1), i, "paid", "0", "0", err) for i, err in enumerate([0, 6, 11, 16])]
    pts = scorecard.band_points_of(scorecard.inputs_of(scorecard.merged_months(_metrics(spark, rows))))
    got = {r.subscription_id: r.points for r in pts.filter("metric = 'top_up_errors' AND month = DATE'2024-10-01'")
           .collect()}
    assert got == {0: 7.5, 1: 5.0, 2: 2.5, 3: 0.0}


def test_absent_month_still_adds_fifteen(spark):
    # Present in October only, with nothing earning points but the zero-count bands.
    rows = [(dt.date(2024, 10, 1), 1, None, "0", "0", 100)]
    score = scorecard.score_of(scorecard.merged_months(_metrics(spark, rows))).collect()[0].score
    # October: tickets 7.5 only; November and December: errors 7.5 + tickets 7.5 each.
    assert score == 7.5 + 15.0 + 15.0
