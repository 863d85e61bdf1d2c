"""Cut a corpus into shards of nearly equal size that keep equal texts together.

Texts are laid out in the order of a hash, in a fixed number of slices; a slice is never
cut, so copies of a text always share a shard.  The smallest shard capacity for which the
ordered slices fit into the wanted number of shards is found by binary search, each
candidate being checked by filling shards greedily, and the cuts of that capacity are used.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table
from tollworks.session import materialize


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First index of each shard after the first, for the smallest possible largest shard.

    Fewer cuts than ``shards - 1`` mean that the remaining shards stay empty.
    """
    ends = list(accumulate(sizes, initial=0))

    def fill(capacity: int) -> list[int]:
        cuts, at = [], 0
        while (at := bisect_right(ends, ends[at] + capacity) - 1) < len(sizes):
            cuts.append(at)
            if len(cuts) >= shards:
                break
        return cuts

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(fill(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return fill(low)


def assign_slices(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each slice.  A slice larger than an even share gets a shard of its own first,
    so that one very frequent text does not set the capacity of all the others."""
    rest, alone = dict(sizes), []
    while shards - len(alone) > 1 and rest:
        largest = max(rest, key=lambda s: (rest[s], -s))
        if rest[largest] * (shards - len(alone)) <= sum(rest.values()):
            break
        alone.append(largest)
        del rest[largest]
    order = sorted(rest)
    cuts = contiguous_cuts([rest[s] for s in order], shards - len(alone))
    placed = {s: len(alone) + bisect_right(cuts, i) for i, s in enumerate(order)}
    return placed | {s: i for i, s in enumerate(alone)}


def balanced_shards(docs: DataFrame, shards: int = 8, slices: int = 1 << 16, runs: int = 256,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its shard and its place there.

    ``size`` is the text's UTF-8 bytes plus one (a null text counts as empty), and shards are
    balanced by it.  ``slot`` numbers the rows of a shard from 0 without gaps.  ``slices``
    bounds the table that is searched for cuts, whatever the size of the corpus: a shard
    exceeds the best capacity by one slice at most.  ``runs`` is the number of pieces in
    which the rows of a shard are numbered; raise it for shards of billions of rows.
    Repeated rows are placed together, each with a slot of its own.  Other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.col("text")
    rows = materialize(id_and_text(docs, id_column, text_column).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slices)).cast("int").alias("slice"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run")))

    sizes = {r["slice"]: r["total"] for r in rows.groupBy("slice").agg(F.sum("size").alias("total")).collect()}
    placed = docs.sparkSession.createDataFrame(list(assign_slices(sizes, shards).items()), "slice int, shard int")
    sharded = rows.join(F.broadcast(placed), "slice")

    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sharded.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return (sharded.withColumn("place", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "run"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus in one of eight shards of nearly equal bytes."""
    return balanced_shards(table(spark, root, "documents"))
