"""The test of a model on a later year, on a few made-up customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tollworks.plans import credit
from tollworks.plans import default_model as dm
from tollworks.sources.tables import SCHEMAS


def _store(spark, root, name, rows):
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")


def test_features_rest_on_customers_with_a_label(spark, tmp_path, monkeypatch):
    def entry(number, subscription, day, op_type, balance):
        return {"entry_id": number, "subscription_id": subscription, "occurred_at": dt.datetime.fromisoformat(day),
                "op_type": op_type, "amount": Decimal(10), "balance_before": Decimal(balance)}

    # Customer 1 has two subscriptions and repays late in 2024, customer 2 only ever uses, customer 3 is new in 2024.
    ledger = [entry(1, 11, "2023-03-01", 7, 50), entry(2, 12, "2023-04-01", 7, -5), entry(3, 21, "2023-05-01", 7, 50),
              entry(4, 11, "2024-02-01", 7, -5), entry(5, 11, "2024-03-01", 1, -15),
              entry(6, 31, "2024-02-01", 7, -5), entry(7, 31, "2024-02-02", 1, -15)]
    root = str(tmp_path / "tables")
    _store(spark, root, "ledger", ledger)
    _store(spark, root, "subscriptions", [{"subscription_id": s, "customer_id": s // 10} for s in (11, 12, 21, 31)])
    _store(spark, root, "customers", [{"customer_id": c, "is_person": True} for c in (1, 2, 3)])

    seen = []
    build = credit.build_features

    def watched(tables, as_of):
        seen.append({r.entry_id for r in tables.ledger.select("entry_id").collect()})
        return build(tables, as_of)

    monkeypatch.setattr(credit, "build_features", watched)
    rows = dm.back_test(spark, root, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [(1, 1.0, 29, 0.0)]
    assert sorted(seen, key=len) == [set(), {1, 2}]
