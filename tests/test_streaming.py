"""Streams split into many micro-batches, stopped and restarted, equal the batch result."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F
from tollworks.plans import reference_sql
from tollworks.sources.tables import SCHEMAS, read_table, table_path
from tollworks.streaming import message_dedup, tag_scores

SQL = reference_sql()


def _split(spark, root, table, folder, parts):
    """Write a table as several files in shuffled order; return the file paths."""
    staging = folder + "_staging"
    read_table(spark, root, table).orderBy(F.rand(7)).repartition(parts).write.parquet(staging)
    return sorted(glob.glob(staging + "/*.parquet"))


def _deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_message_dedup_with_restart(spark, odd, tmp_path):
    files = _split(spark, odd, "message_passages", str(tmp_path / "m"), 4)
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "target"), str(tmp_path / "ckpt")
    _deliver(files[:2], src)
    message_dedup.run_dedup(spark, src, target, ckpt, files_per_trigger=1, glob="*.parquet")
    _deliver(files[2:], src)
    got = message_dedup.run_dedup(spark, src, target, ckpt, files_per_trigger=1, glob="*.parquet")
    want = read_table(spark, odd, "message_passages").dropDuplicates(["item_id"])
    assert got.count() == got.select("item_id").distinct().count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_message_dedup_without_messages(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["message_passages"]).write.parquet(table_path(str(tmp_path), "message_passages"))
    got = message_dedup.message_dedup_stream(spark, str(tmp_path))
    assert got.columns == message_dedup.COLUMNS and got.count() == 0
