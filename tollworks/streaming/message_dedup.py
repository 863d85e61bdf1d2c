"""Ingest the message feed as a stream, storing each redelivered message once.

A redelivery repeats every value of the original, so it has the same passage day.  The
target is partitioned by that day; each micro-batch drops copies within itself and then
appends only item ids that the touched day partitions do not hold yet.  A micro-batch
replayed after a restart finds its items already stored and appends nothing, however
late the redelivery arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import epoch_day
from tollworks.session import fresh_output_dir
from tollworks.sources.storage import path_exists, write_table
from tollworks.sources.tables import SCHEMAS, table_path

COLUMNS = [f.name for f in SCHEMAS["message_passages"].fields]


class AppendNewItems:
    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.dropDuplicates(["item_id"]).withColumn("day", epoch_day("epoch_s")).persist()
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if not days:
            rows.unpersist()
            return
        if path_exists(self.spark, self.target):
            stored = (self.spark.read.parquet(self.target)
                      .filter(F.col("day").isin(*[F.lit(d) for d in days])).select("item_id"))
            rows_new = rows.join(stored, on="item_id", how="left_anti")
        else:
            rows_new = rows
        write_table(rows_new.select(*COLUMNS, "day"), self.target, mode="append", partition_by=["day"])
        rows.unpersist()


def run_dedup(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
              files_per_trigger: int | None = None, glob: str = "message_passages*.parquet") -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["message_passages"]).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.option("recursiveFileLookup", "true").parquet(source_dir)
    query = (stream.writeStream.foreachBatch(AppendNewItems(spark, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_target(spark, target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The stored messages; none where no message has arrived yet."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], SCHEMAS["message_passages"])
    return spark.read.parquet(target).select(*COLUMNS)


def message_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message feed of ``root`` streamed into a fresh deduplicated table."""
    out = fresh_output_dir(spark, "message_dedup_stream")
    # The table may be one file or a folder of files with any names.
    return run_dedup(spark, table_path(root, "message_passages"), out + "/messages", out + "/checkpoint", glob="*")
