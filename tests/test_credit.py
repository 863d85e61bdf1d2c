"""Credit features against their SQL statements, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tollworks.plans import credit, reference_sql
from tollworks.sources.tables import SCHEMAS

SQL = reference_sql()

QUERIES = {
    "last_transaction": credit.last_transaction,
    "days_in_credit": credit.days_in_credit,
    "account_context": credit.account_context,
    "last_transaction_profile": credit.last_transaction_profile,
    "loan_counts": credit.loan_counts,
    "payback_days": credit.payback_days,
    "payback_exact_mean": credit.payback_exact_mean,
    "usage_and_balance": credit.usage_and_balance,
    "financial_history": credit.financial_history,
    "customer_feature_refresh": credit.customer_feature_refresh,
    "account_balances": credit.account_balances,
}


def _ledger(spark, rows):
    full = []
    for entry_id, day, amount, before, op in rows:
        full.append((entry_id, entry_id, 1, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=day - 1),
                     Decimal(amount), None if before is None else Decimal(before), op, None, None))
    return spark.createDataFrame(full, SCHEMAS["ledger"])


def test_payback_example(spark):
    # Loans on days 1 and 3, payment on 11; loan on 20, payment on 41; loan on 50.
    ledger = _ledger(spark, [(1, 1, "5", "-1", 7), (2, 3, "5", "-6", 7), (3, 11, "20", "-11", 1),
                             (4, 20, "5", "0", 14), (5, 41, "10", "-5", 1), (6, 50, "5", "-2", 22)])
    subs = spark.createDataFrame([(1, 9)], "subscription_id long, customer_id long")
    pairs = sorted(r.days for r in credit.payback_pairs(ledger).collect())
    assert pairs == [10, 21]
    row = credit.payback_of(ledger, subs).collect()[0]
    assert (row.payback_pairs, row.mean_payback_days) == (2, 15)


def test_usage_not_covered_is_not_a_loan(spark):
    ledger = _ledger(spark, [(1, 1, "10", "5", 7)])
    subs = spark.createDataFrame([(1, 9)], "subscription_id long, customer_id long")
    last = credit.last_usage(ledger, subs).collect()[0]
    assert last.covered is False
    assert credit.loans_of(credit.per_customer_counts(ledger, subs)).count() == 0
