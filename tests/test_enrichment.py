"""Record enrichment against its SQL statements and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tollworks.plans import enrichment, reference_sql
from tollworks.sources.tables import SCHEMAS

SQL = reference_sql()

QUERIES = {
    "tax_id_keys": enrichment.tax_id_keys,
    "enrich_master": enrichment.enrich_master,
    "last_active_month": enrichment.last_active_month,
    "enrichment_waves": enrichment.enrichment_waves,
    "fee_waivers": enrichment.fee_waivers,
    "paying_customers": enrichment.paying_customers,
    "priority_groups": enrichment.priority_groups,
    "vehicle_worklist": enrichment.vehicle_worklist,
    "enrichment_delivery": enrichment.enrichment_delivery,
}


def test_tax_key_ignores_format(spark):
    # Made-up tax ids in several formats, for the test.
    df = spark.createDataFrame([(1, "001.234.567-89"), (2, " 123456789 "), (3, None), (4, "00.000.007/9320-02")],
                               "customer_id long, tax_id string")
    rows = {r.customer_id: (r.tax_key, r.is_person) for r in enrichment.tax_keys_of(df).collect()}
    assert rows[1] == ("123456789", True) and rows[2] == ("123456789", True)
    assert rows[3] == (None, None)
    assert rows[4] == ("7932002", False)


def test_empty_master_blocks_vendor(spark):
    # Made-up customers and one vendor row for the test.
    cust = spark.createDataFrame(
        [(1, "111", None, None, None, None, True, "", None, None, None, None),
         (2, "222", None, None, None, None, True, None, None, None, None, None)], SCHEMAS["customers"])
    vend = spark.createDataFrame([("111", "v", dt.date(2024, 1, 1), "B", None, None, None),
                                  ("222", "v", dt.date(2024, 1, 1), "B", None, "REGULAR", None)],
                                 SCHEMAS["vendor_delivery"])
    got = {r.customer_id: (r.income_band, r.tax_status) for r in enrichment.enriched_master(cust, vend).collect()}
    assert got == {1: (None, None), 2: ("b", "regular")}


def test_enrichment_rerun_is_stable(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = sorted(enrichment.run_enrichment(spark, sf0001, out).collect())
    master1 = sorted(spark.read.parquet(out + "/customer_master").collect())
    second = sorted(enrichment.run_enrichment(spark, sf0001, out).collect())
    master2 = sorted(spark.read.parquet(out + "/customer_master").collect())
    assert first == second and master1 == master2
