"""CSV round trip, text line scans and registry records on built inputs."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from tollworks.plans import exchange
from tollworks.sources import registry, text
from tollworks.sources.tables import read_table


def test_csv_roundtrip_keeps_every_value(spark, odd):
    original = read_table(spark, odd, "subscriptions")
    loaded = exchange.csv_roundtrip(spark, odd)
    assert loaded.count() == original.count()
    assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_csv_roundtrip_odd_text(spark, tmp_path):
    # Made-up values for the test: blanks, empty text, quotes, separators, line breaks, accents.
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType())])
    rows = [(1, " padded "), (2, ""), (3, None), (4, 'say "hi", then\nleave'), (5, "ação")]
    df = spark.createDataFrame(rows, schema)
    back = exchange.roundtrip(spark, df, str(tmp_path / "t"), schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_scan(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("From a   \nfrom b\n  From c\nFrom d\t\nother\n")
    got = [r.line for r in text.lines_with_prefix(spark, str(path), "From ").orderBy("line").collect()]
    assert got == ["From a", "From d"]
    assert text.count_with_prefix(spark, str(path), "From ").collect()[0].lines == 2


def test_registry_records_stack_fields(spark):
    # Made-up registry answers for the test.
    def fetch(key):
        return None if key == "3" else json.dumps({"name": f"Co {key}", "size": int(key), "address": {"city": "X"}})

    keys = spark.createDataFrame([("1",), ("2",), ("2",), ("3",), (None,)], "k string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType()),
                           T.StructField("address", T.StructType([T.StructField("city", T.StringType())]))])
    got = {r.company_id: r for r in registry.registry_records(keys, "k", fetch, schema).collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["2"].size == 2 and got["2"].address.city == "X" and got["3"].name is None
