"""Catalog tables: write modes, column-pruned scans, staged views, SQL files and the
ordered refresh of derived tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tollworks.sources import catalog
from tollworks.sources.tables import read_table


def test_write_modes_and_scan(spark, sf0001):
    lanes = read_table(spark, sf0001, "lanes")
    n = lanes.count()
    catalog.table_write(lanes, "lanes_copy", catalog.REPLACE)
    assert catalog.table_scan(spark, "lanes_copy", ["lane_id", "state"]).columns == ["lane_id", "state"]
    catalog.table_write(lanes, "lanes_copy", catalog.APPEND)
    assert spark.table("lanes_copy").count() == 2 * n
    catalog.table_write(lanes.limit(3), "lanes_copy", catalog.TRUNCATE)
    assert spark.table("lanes_copy").count() == 3
    with pytest.raises(ValueError):
        catalog.table_write(lanes, "lanes_copy", "merge")


def test_staged_view_and_sql_file(spark, sf0001, tmp_path):
    subs = read_table(spark, sf0001, "subscriptions")
    catalog.stage(subs.select("subscription_id", F.lower(F.trim("segment")).alias("segment")), "subs_stage",
                  reused=True)
    path = tmp_path / "by_segment.sql"
    path.write_text("SELECT segment, count(*) AS n FROM subs_stage WHERE segment <> :skip GROUP BY segment",
                    encoding="utf-8")
    got = {r.segment: r.n for r in catalog.sql_file_query(spark, str(path), {"skip": "fleet"}).collect()}
    expected = {r[0]: r[1] for r in subs.groupBy(F.lower(F.trim("segment"))).count().collect() if r[0] != "fleet"}
    assert got == {k: v for k, v in expected.items() if k is not None}


def test_refresh_runs_inputs_first(spark, sf0001):
    steps = [
        ("ledger_usage", lambda s: read_table(s, sf0001, "ledger").filter(F.col("op_type") == 7)),
        ("ledger_usage_days", lambda s: s.table("ledger_usage").groupBy(F.to_date("occurred_at").alias("day")).count()),
    ]
    assert catalog.refresh_views(spark, steps) == ["ledger_usage", "ledger_usage_days"]
    usage = read_table(spark, sf0001, "ledger").filter(F.col("op_type") == 7).count()
    assert spark.table("ledger_usage_days").agg(F.sum("count")).first()[0] == usage
