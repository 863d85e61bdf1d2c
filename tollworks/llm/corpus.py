"""Reading the corpus tables and passing their texts to Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that the operators read, as ``doc_id`` and ``text``; a null text becomes empty."""
    return docs.select(docs[id_column].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_column], F.lit("")).alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[tuple[list[int], list[str]]]:
    """(ids, texts) of a few rows at a time, so that a task's memory does not follow the batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()
