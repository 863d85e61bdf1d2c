"""Data profiling: is a table, and above all the feature table, fit for modelling?

Thin compositions of the profiling operators over the input tables, plus the feature
table report, which also saves a snapshot of the table it profiled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.operators import profiling
from tollworks.plans import credit
from tollworks.session import fresh_output_dir
from tollworks.sources.storage import write_table
from tollworks.sources.tables import Tables

KEY_CANDIDATES = [("ledger", "entry_id"), ("ledger", "subscription_id"), ("subscriptions", "subscription_id"),
                  ("subscriptions", "tax_id"), ("message_passages", "item_id")]
DATE_COLUMNS = [("ledger", ["occurred_at"]), ("subscriptions", ["started_at", "cancelled_at"]),
                ("message_passages", ["created_at"]), ("file_details", ["passed_at", "received_at"])]


def null_profile(spark: SparkSession, root: str, table: str = "customers") -> DataFrame:
    """Row count and per-column NULL counts and percentages of one input table."""
    return profiling.null_profile(Tables(spark, root).get(table))


def key_profile(spark: SparkSession, root: str, candidates=None) -> DataFrame:
    """Uniqueness figures of candidate key columns."""
    t = Tables(spark, root)
    parts = [profiling.key_profile(t.get(table), column)
             .select(F.lit(table).alias("table_name"), F.lit(column).alias("column"), "*")
             for table, column in (candidates or KEY_CANDIDATES)]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(spark: SparkSession, root: str, table: str = "message_passages", key: str = "item_id") -> DataFrame:
    """Keys that occur more than once, with copies and distinct versions."""
    return profiling.duplicate_keys(Tables(spark, root).get(table), key)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of ledger amounts and prior balances per operation type."""
    return profiling.describe_columns(Tables(spark, root).ledger, ["amount", "balance_before"], ["op_type"])


def value_counts(spark: SparkSession, root: str, table: str = "subscriptions", column: str = "vehicle_class") -> DataFrame:
    """Frequencies and shares of a categorical column, values taken as stored."""
    return profiling.value_counts(Tables(spark, root).get(table), column)


def value_histogram(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 300.0, width: float = 10.0) -> DataFrame:
    """Ledger amounts in fixed-width bins."""
    return profiling.histogram(Tables(spark, root).ledger, "amount", lo, hi, width)


def date_range_profile(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest value of the main date and time columns."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [profiling.date_range(t.get(n), n, cols) for n, cols in DATE_COLUMNS])


def feature_report(spark: SparkSession, features: DataFrame, snapshot_path: str) -> DataFrame:
    """Save a snapshot of the feature table and profile that snapshot."""
    write_table(features, snapshot_path)
    return profiling.column_report(spark.read.parquet(snapshot_path))


def feature_quality_report(spark: SparkSession, root: str, as_of=credit.DEFAULT_AS_OF) -> DataFrame:
    """Nulls, distinct counts and ranges of every column of the customer feature table."""
    out = fresh_output_dir(spark, "feature_quality_report")
    return feature_report(spark, credit.build_features(Tables(spark, root), as_of), out + "/feature_snapshot")
