"""Catalog tables, views and SQL kept in files.

Jobs in this package mostly read Parquet folders by path, but a team that keeps its
inputs and results as named tables in a metastore reads, stages and writes them here.
Every function is the plain Spark call a user would write; they exist so the write
modes and the ordered refresh of derived tables are spelled out once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Ways to store a result under a table name.
REPLACE = "replace"      # drop and create: new schema and contents
TRUNCATE = "truncate"    # keep the table's definition, replace its rows
APPEND = "append"        # add rows
WRITE_MODES = (REPLACE, TRUNCATE, APPEND)


def table_scan(spark: SparkSession, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """A qualified table or view, only the named columns (so the scan reads only those)."""
    df = spark.table(name)
    return df.select(*cols) if cols else df


def sql_file_query(spark: SparkSession, path: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run the Spark SQL statement kept in a UTF-8 file, with named ``:parameters`` bound
    from ``args``."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return spark.sql(text, args=dict(args) if args else None)


def table_write(df: DataFrame, name: str, mode: str = REPLACE, partition_by: Sequence[str] | None = None) -> str:
    """Store ``df`` under ``name``: replace (drop and create), truncate (keep the table,
    replace its rows; columns are matched by position, as in INSERT OVERWRITE) or append."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if mode == REPLACE or not exists:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    else:
        df.write.insertInto(name, overwrite=(mode == TRUNCATE))
    return name


def stage(df: DataFrame, name: str, reused: bool = False) -> DataFrame:
    """Name an intermediate result for later SQL steps; keep it cached when several later
    steps read it."""
    staged = df.persist() if reused else df
    staged.createOrReplaceTempView(name)
    return staged


def refresh_views(spark: SparkSession, steps: Sequence[tuple[str, Callable[[SparkSession], DataFrame]]],
                  mode: str = REPLACE) -> list[str]:
    """Rebuild derived tables in the given order, inputs first: each step's builder runs
    after the tables of the earlier steps have been stored, so it reads their new rows."""
    done = []
    for name, build in steps:
        table_write(build(spark), name, mode)
        done.append(name)
    return done
