"""Clean a document corpus and pack it for training, one stored stage at a time.

Each stage takes the documents that the one before kept, in the columns of ``documents``, and
returns what goes on.  The last returns the pieces of documents in their training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import DOCUMENT_COLUMNS, table
from tollworks.llm.exact_dedup import duplicate_groups
from tollworks.llm.near_dedup import near_duplicate_classes
from tollworks.llm.packing import pack_examples
from tollworks.llm.quality import score_quality
from tollworks.llm.secrets import mask_secrets
from tollworks.session import fresh_output_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped`` (doc_id)."""
    return docs.join(dropped, "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    scored = score_quality(docs, docs, table(spark, sf_dir, "labels"))
    return without(docs, scored.filter("predicted = 0").select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, duplicate_groups(docs).filter("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of texts that are alike."""
    return without(docs, near_duplicate_classes(docs).filter("not kept").select("doc_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = mask_secrets(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_examples(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus, each reading the stored result of the one before."""
    folder = fresh_output_dir(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
