"""Exact duplicates: which documents hold the same text, and which one of them stays.

Texts are equal when they are identical after lower-casing the letters A to Z.  Rows are
grouped by the 128-bit hash of that text, and the texts inside each group are then compared
byte by byte with the text that stays, so a hash collision never merges two documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table
from tollworks.session import materialize


def fold_case(text: Column) -> Column:
    """Lower-case A to Z and nothing else (``lower`` does just that to a text of one-byte characters)."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     group_hash=lambda text: F.unhex(F.md5(text))) -> DataFrame:
    """One row per document: the document of its group that stays, and the size of the group.

    Returns doc_id, keep_id (the largest id of the group), group_size, kept and text_sha256
    (of the case-folded text).  A null text counts as empty, and all empty texts are one
    group.  Rows without an id are counted in their group but never stay; repeated rows of
    one id stay or go together.  Other columns are ignored.  An empty table gives no rows.

    Only ids and hashes are shuffled to form the groups.  Texts travel for the byte
    comparison, where a large group is a skewed join that Spark splits over tasks.
    """
    texts = id_and_text(docs, id_column, text_column).select("doc_id", fold_case(F.col("text")).alias("folded"))
    hashed = texts.withColumn("hash", group_hash(F.col("folded")))
    keys = materialize(hashed.select("doc_id", "hash", F.sha2("folded", 256).alias("text_sha256")))

    # Groups are stored before they are joined: each join then has a shuffle of its own, in which
    # Spark can split a large group.
    repeated = materialize(keys.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("members"))
                           .filter("members > 1").select("hash", "keep_id"))
    members = materialize(hashed.join(repeated, "hash"))  # the repeated texts alone go on from here
    stays = members.filter("doc_id <=> keep_id").select("hash", "folded")
    collided = (members.join(stays, ["hash", "folded"], "left_anti")
                .select("doc_id", "hash", F.concat(F.lit("="), "folded").alias("own_text")).distinct())

    told_apart = (keys.join(collided, ["doc_id", "hash"], "left")
                  .withColumn("own_text", F.coalesce("own_text", F.lit(""))))
    groups = materialize(told_apart.groupBy("hash", "own_text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return told_apart.join(groups, ["hash", "own_text"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate group of every document of the corpus."""
    return duplicate_groups(table(spark, root, "documents"))
