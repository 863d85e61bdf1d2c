"""Follow-up questions (replacements, billing, retention, continuity, wording) against their SQL and hand-made rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tollworks.functions import matches_any
from tollworks.plans import billing, credit, enrichment, lifecycle, reference_sql, replacements

QUERIES = {
    "replacement_effect": replacements.replacement_effect,
    "open_tags": replacements.open_tags,
    "billing_reconciliation": billing.billing_reconciliation,
    "subscription_retention": lifecycle.subscription_retention,
    "ledger_continuity": credit.ledger_continuity,
    "waiver_wording_match": enrichment.waiver_wording_match,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same(QUERIES[name](spark, root), reference_sql()[name], root)


def test_break_across_buckets(spark):
    rows = [(1, 1, 50.0, 10.0, 7), (1, 12, 45.0, 5.0, 1), (1, 25, 50.0, 1.0, 7), (2, 3, None, 1.0, 7), (2, 4, 9.0, 1.0, 7)]
    ledger = spark.createDataFrame(rows, "balance_id long, entry_id long, balance_before double, amount double, op_type int")
    ledger = ledger.selectExpr("balance_id", "entry_id", "CAST(balance_before AS DECIMAL(18,2)) AS balance_before",
                               "CAST(amount AS DECIMAL(18,2)) AS amount", "op_type")
    for width in (4, 1 << 20):
        got = {r.balance_id: (r.entries, r.breaks, r.first_break, float(r.gap))
               for r in credit.continuity_of(ledger, width).collect()}
        assert got == {1: (3, 1, 12, 5.0), 2: (2, 0, None, 0.0)}


def test_unknown_replaced_device_leaves_no_open_tag(spark):
    subs = spark.createDataFrame([(1, 1, " ab ", None), (2, 2, "cd", None)],
                                 "subscription_id long, tag_id long, device_id string, cancelled_at timestamp_ntz")

    def left(devices):
        swaps = spark.createDataFrame([(d,) for d in devices], "old_device_id string")
        return sorted(r.subscription_id for r in replacements.open_subscriptions(subs, swaps).collect())

    assert (left([]), left(["AB", "AB"]), left(["AB", None])) == ([1, 2], [2], [])


def test_patterns_cover_the_whole_text(spark):
    texts = ["flex", "fleet flex", "a\nflex", "f_ex", "50\\%", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")

    def found(*patterns):
        return [r.t for r in df.filter(matches_any("t", patterns)).collect()]

    assert found("flex") == ["flex"]
    assert found("%flex") == ["flex", "fleet flex", "a\nflex"]
    assert found("f_ex") == ["flex", "f_ex"]
    assert found("50\\_") == ["50\\%"]
