"""Billing reconciliation: which reported passages were never billed, and which more than once?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import epoch_day, month_start
from tollworks.plans.tags import operator_codes
from tollworks.session import fresh_output_dir, materialize
from tollworks.sources.storage import write_table
from tollworks.sources.tables import Tables

MESSAGE_KEY = ["operator_code", "operator_passage_id"]
NOT_BILLED = 2
MONEY = "decimal(28,2)"


def message_transactions(passages: DataFrame, links: DataFrame) -> DataFrame:
    """Transactions of each message passage, whichever of its resends they name."""
    items = passages.select("item_id", *MESSAGE_KEY).distinct()
    return (links.filter(F.col("item_id").isNotNull()).select("item_id", "transaction_id", "amount")
            .join(items, "item_id").dropDuplicates([*MESSAGE_KEY, "transaction_id"]).drop("item_id"))


def file_transactions(details: DataFrame, links: DataFrame) -> DataFrame:
    """Transactions of each line of the file feed."""
    return (links.filter(F.col("detail_id").isNotNull()).select("detail_id", "transaction_id", "amount")
            .join(details.select("detail_id"), "detail_id", "left_semi").dropDuplicates(["detail_id", "transaction_id"]))


def billed_per_passage(transactions: DataFrame, key: list[str]) -> DataFrame:
    """Number and amount of each passage's transactions, and the amount beyond the first of them."""
    first = F.min(F.struct("transaction_id", "amount"))["amount"]
    return transactions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("times"), F.sum("amount").cast(MONEY).alias("amount"),
        (F.sum("amount") - first).cast(MONEY).alias("excess"))


def reconciled(passages: DataFrame) -> DataFrame:
    """Counts and amounts per feed, operator and month of passages with their ``times`` billed."""
    times = F.coalesce("times", F.lit(0))
    return passages.groupBy("feed", "operator_id", "month").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if((times == 0) & ~F.col("due")).alias("not_due"),
        F.count_if((times == 0) & F.col("due")).alias("unbilled"), F.count_if(times == 1).alias("billed_once"),
        F.count_if(times > 1).alias("billed_repeatedly"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("amount", "excess")])


def reconcile(t: Tables, out_dir: str) -> DataFrame:
    """Reconcile both feeds with the billed transactions.

    Passages billed more than once are stored with their transactions under
    ``out_dir/billed_repeatedly``, one row per transaction.
    """
    by_message = materialize(message_transactions(t.message_passages, t.passage_links))
    by_file = materialize(file_transactions(t.file_details, t.passage_links))
    message_billed, file_billed = billed_per_passage(by_message, MESSAGE_KEY), billed_per_passage(by_file, ["detail_id"])

    message = (t.message_passages.groupBy(*MESSAGE_KEY).agg(F.min("epoch_s").alias("epoch_s"))
               .join(message_billed, MESSAGE_KEY, "left").join(operator_codes(t.lanes), "operator_code", "left")
               .select(F.lit("message").alias("feed"), "operator_id", month_start(epoch_day("epoch_s")).alias("month"),
                       F.lit(True).alias("due"), "times", "amount", "excess"))
    file = (t.file_details.join(file_billed, "detail_id", "left")
            .select(F.lit("file").alias("feed"), "operator_id", month_start("passed_at").alias("month"),
                    F.coalesce(F.col("billing_status") != NOT_BILLED, F.lit(True)).alias("due"),
                    "times", "amount", "excess"))

    repeated = (by_message.join(message_billed.filter("times > 1").select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
                .withColumn("feed", F.lit("message"))
                .unionByName(by_file.join(file_billed.filter("times > 1").select("detail_id"), "detail_id", "left_semi")
                             .withColumn("feed", F.lit("file")), allowMissingColumns=True))
    write_table(repeated, out_dir + "/billed_repeatedly")
    return reconciled(message.unionByName(file))


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Passages per feed, operator and month by how often they were billed."""
    return reconcile(Tables(spark, root), fresh_output_dir(spark, "billing_reconciliation"))
