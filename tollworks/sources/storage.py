"""Writing results: whole tables, day partitions, keyed upserts and CSV exports.

Plain Parquet has no MERGE, so keyed changes are written as "everything else plus the
new rows" into a staging folder first and only then copied over the target.  No plan
ever reads and overwrites the same path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Overwrite only the partitions present in ``df`` (e.g. the days just recomputed)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def replace_by_key(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str],
                   staging_root: str | None = None) -> str:
    """Upsert ``new_rows`` into the Parquet table at ``path`` by ``keys``.

    Existing rows whose key appears in ``new_rows`` are replaced, others are kept.  A rerun
    with the same rows leaves the table unchanged.
    """
    if not path_exists(spark, path):
        write_table(new_rows, path)
        return path
    current = spark.read.parquet(path)
    kept = current.join(new_rows.select(*keys).distinct(), on=list(keys), how="left_anti")
    merged = kept.unionByName(new_rows.select(*current.columns))
    staging = (staging_root or path.rstrip("/") + "_staging") + "/" + uuid.uuid4().hex
    write_table(merged, staging)
    write_table(spark.read.parquet(staging), path)
    remove_own_folder(spark, staging)
    return path


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header row; NULL and empty text stay distinguishable.

    ``single_file`` coalesces to one partition and is meant only for bounded outputs such
    as a replacement batch of at most k rows.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True)
     .option("quoteAll", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return path


# Read-side stand-in for a quoted empty field, so that empty text is not taken for NULL
# (an unquoted empty field) and can be restored to ''.
EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Typed CSV load: header skipped, quotes and embedded line breaks honoured, declared
    schema applied; empty text stays '' and NULL stays NULL; invalid UTF-8 bytes
    (decoded as U+FFFD) become spaces."""
    df = (spark.read.schema(schema)
          .option("emptyValue", EMPTY_MARK)
          .option("header", True)
          .option("multiLine", True)
          .option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
          .option("dateFormat", "yyyy-MM-dd")
          .option("mode", "FAILFAST")
          .csv(path))
    text_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]

    def restore(c: str):
        col = F.translate(F.col(c), "\ufffd", " ")
        return F.when(col == F.lit(EMPTY_MARK), F.lit("")).otherwise(col).alias(c)

    return df.select(*[restore(c) if c in text_cols else F.col(c) for c in df.columns])
