"""Data exchange: tables exported as CSV and loaded back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollworks.session import fresh_output_dir
from tollworks.sources.storage import export_csv, read_csv
from tollworks.sources.tables import SCHEMAS, Tables


def roundtrip(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` as CSV with a header and load it back with the declared schema."""
    export_csv(df, path)
    return read_csv(spark, path, schema)


def csv_roundtrip(spark: SparkSession, root: str, table: str = "subscriptions") -> DataFrame:
    """A table exported as CSV and loaded back, equal to the original."""
    out = fresh_output_dir(spark, "csv_roundtrip")
    return roundtrip(spark, Tables(spark, root).get(table), out + "/" + table, SCHEMAS[table])
