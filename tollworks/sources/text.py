"""Lines of text files: right-trimmed, then kept or counted by prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path``, right-trimmed, with its file name."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.regexp_replace(F.col("value"), r"\s+$", "").alias("line"))


def lines_with_prefix(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Right-trimmed lines that start with ``prefix``."""
    return lines(spark, path).filter(F.col("line").startswith(prefix))


def count_with_prefix(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Number of such lines per file."""
    return lines_with_prefix(spark, path, prefix).groupBy("file").agg(F.count(F.lit(1)).cast("long").alias("lines"))
