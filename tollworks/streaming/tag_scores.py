"""The daily score log kept current while passages arrive as a stream.

Both feeds are read with Structured Streaming.  Each micro-batch is classified and
unified exactly as in batch, then handled in ``foreachBatch``:

1. the batch's distinct reads that the reads table does not hold yet are appended to it
   (partitioned by passage day, so the check reads only the days the batch touches);
2. the log rows of every touched day are recomputed from all stored reads of that day and
   replace those day partitions of the log (through a staging folder, so no plan reads
   and overwrites the same path).

No watermark is set: a watermark would finalise a day once its lateness bound passed and
drop later rows, while a passage counts on its passage day however late it is billed.
The reads table is the state: a day's score is always recomputed from all of its reads,
so the floor at zero applies to the whole day and never to a micro-batch, late rows count
on their passage day however late they arrive, and a micro-batch replayed after a
failure or restart changes nothing (its reads are already stored, the day is recomputed
to the same rows).  The query's checkpoint records which source files were processed.
Reads older than any retention (or produced outside the stream) are folded in with
:func:`backfill_days`, which recomputes days from the batch tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import day_window
from tollworks.plans import tags
from tollworks.session import fresh_output_dir
from tollworks.sources.storage import path_exists, remove_own_folder, replace_partitions, write_table
from tollworks.sources.tables import SCHEMAS, Tables, table_path

READ_COLUMNS = tags.READ_COLUMNS


def _stream(spark: SparkSession, root: str, folder: str | None, table: str, files_per_trigger: int | None,
            glob: str | None = None) -> DataFrame:
    """Files of ``folder`` as they arrive; without one, those of the table below ``root``, which may be one
    file or a folder of files with any names."""
    if folder is None:
        folder, glob = table_path(root, table), glob or "*"
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob or f"{table}*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


def streamed_reads(spark: SparkSession, root: str, message_dir: str | None, file_dir: str | None, as_of,
                   files_per_trigger: int | None = None, message_glob: str | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Unified reads of both streams (distinctness is enforced per micro-batch and against
    the stored reads)."""
    lanes = Tables(spark, root).lanes
    msg = tags.classify_message_reads(_stream(spark, root, message_dir, "message_passages", files_per_trigger,
                                           message_glob), as_of)
    msg = (msg.join(tags.operator_codes(lanes), on="operator_code", how="left")
           .select(F.lit("message").alias("feed"), "operator_id", "day", "plaza", "lane", "device_id", "outcome")
           .filter(F.col("outcome") == tags.READ_FAIL))
    fil = tags.classify_file_reads(_stream(spark, root, file_dir, "file_details", files_per_trigger,
                                           file_glob), as_of).select(
        F.lit("file").alias("feed"), "operator_id", "day", "plaza", "lane", "device_id", "outcome")
    both = msg.unionByName(fil)
    return both.filter((F.col("outcome") != tags.UNCLASSIFIED) & F.col("device_id").isNotNull())


def _same_read(a: DataFrame, b: DataFrame):
    cond = None
    for c in READ_COLUMNS:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return cond


class LogUpdater:
    """The ``foreachBatch`` handler: store new reads, recompute touched days."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str, as_of):
        self.spark = spark
        self.reads_path = out_dir + "/reads"
        self.log_path = out_dir + "/score_log"
        self.staging = out_dir + "/staging"
        t = Tables(spark, root)
        self.weights = tags.device_weights(t.subscriptions, t.active_base, t.score_params, as_of).persist()

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        reads = batch.select(*READ_COLUMNS).distinct().persist()
        days = [r[0] for r in reads.select("day").distinct().collect()]
        if not days:
            reads.unpersist()
            return
        if path_exists(self.spark, self.reads_path):
            stored = (self.spark.read.parquet(self.reads_path)
                      .filter(F.col("day").isin(*[F.lit(d) for d in days])).select(*READ_COLUMNS))
            fresh = reads.join(stored, _same_read(reads, stored), "left_anti")
        else:
            fresh = reads
        write_table(fresh, self.reads_path, mode="append", partition_by=["day"])
        reads.unpersist()
        self.recompute(days)

    def recompute(self, days: list) -> None:
        day_reads = (self.spark.read.parquet(self.reads_path)
                     .filter(F.col("day").isin(*[F.lit(d) for d in days])).select(*READ_COLUMNS))
        log = tags.score_daily(day_reads, self.weights)
        stage = f"{self.staging}/{uuid.uuid4().hex}"
        write_table(log, stage, partition_by=["day"])
        if path_exists(self.spark, stage):
            replace_partitions(self.spark.read.parquet(stage), self.log_path, ["day"])
        remove_own_folder(self.spark, stage)


def run_stream(spark: SparkSession, root: str, out_dir: str, message_dir: str | None = None,
               file_dir: str | None = None, as_of=tags.DEFAULT_AS_OF, files_per_trigger: int | None = None,
               checkpoint: str | None = None, message_glob: str | None = None,
               file_glob: str | None = None) -> DataFrame:
    """Process all available input (``availableNow``) and return the log.

    Call again with the same ``out_dir`` and ``checkpoint`` after more files arrive, or
    after a stop, to continue from where the previous run ended."""
    updater = LogUpdater(spark, root, out_dir, as_of)
    reads = streamed_reads(spark, root, message_dir, file_dir, as_of, files_per_trigger,
                           message_glob, file_glob)
    query = (reads.writeStream.foreachBatch(updater)
             .option("checkpointLocation", checkpoint or out_dir + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_log(spark, out_dir)


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    path = out_dir + "/score_log"
    if not path_exists(spark, path):
        return spark.createDataFrame([], tags.EMPTY_LOG_SCHEMA)
    return tags.read_score_log(spark, path)


def backfill_days(spark: SparkSession, root: str, out_dir: str, days: list, as_of=tags.DEFAULT_AS_OF) -> None:
    """Fold reads of the given days from the batch tables into the stored reads and log."""
    t = Tables(spark, root)
    start, end = day_window(as_of, tags.WINDOW_DAYS)
    wanted = [d for d in days if start <= d < end]
    if not wanted:
        return
    reads = tags.unify_reads(tags.classify_message_reads(t.message_passages, as_of),
                             tags.classify_file_reads(t.file_details, as_of), t.lanes)
    updater = LogUpdater(spark, root, out_dir, as_of)
    updater(reads.filter(F.col("day").isin(*[F.lit(d) for d in wanted])), -1)


def tag_score_stream(spark: SparkSession, root: str, as_of=tags.DEFAULT_AS_OF) -> DataFrame:
    """Both feeds of ``root`` streamed into a fresh log; returns the final log."""
    return run_stream(spark, root, fresh_output_dir(spark, "tag_score_stream"), as_of=as_of)
