"""Database tables over JDBC: partitioned reads of a query and whole-table replacement.

Connection details (URL, driver, credentials) are the caller's; nothing here stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Load a query result; with a numeric ``partition_column`` and bounds the read is split
    into ``partitions`` parallel range queries instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000, connections: int | None = None) -> None:
    """Replace a database table with ``df`` using batched inserts from each partition
    (``connections`` caps the number of parallel writers)."""
    out = df.coalesce(connections) if connections else df
    writer = out.write.mode("overwrite").option("batchsize", batch_size)
    writer.jdbc(url, table, properties=dict(properties or {}))
