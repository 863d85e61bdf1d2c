"""Ranked search by words: the documents that share the most telling words with a passage.

The corpus is read once into an index that keeps, for each document, how often it holds each word
of the queries.  Every task then turns blocks of that index into posting lists and works through
each query's words from the rarest to the most frequent.  A document gets an accumulator with
the first of these words that it holds.  Once the words still to come cannot lift a new document to the
k-th best partial score, no accumulators are added, and frequent words are looked up for the
documents that have one only.  What a document scores is exact in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table, text_slices
from tollworks.session import fresh_output_dir

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX_SCHEMA = "doc_id long, n_words long, terms array<int>, counts array<int>"
HIT_SCHEMA = "item_id long, doc_id long, score long"
#: Queries are searched for in groups of about this many bytes, which every task holds.
QUERY_BYTES = 32 << 20
#: Postings that a task turns into one block.
BLOCK_POSTINGS = 2_000_000


def words(content: bytes) -> list[bytes]:
    return content.translate(WORD_BYTES).split()


@dataclass
class Query:
    item_id: int | None
    terms: list[tuple[int, int]]  # (term, occurrences in the query), rarest first


@dataclass
class Statistics:
    documents: int       # with at least one word
    all_words: int
    weights: np.ndarray  # by term


class Block:
    """Posting lists of some documents, with what each posting adds to a score."""

    def __init__(self, doc_ids: pa.Array, lengths: np.ndarray, places: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, stats: Statistics):
        self.doc_ids = doc_ids
        self.id_order = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        length = 25 + 75 * lengths * stats.documents // max(1, stats.all_words)
        gains = stats.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
        order = np.argsort(terms, kind="stable")
        self.places, self.gains = places[order], gains[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(stats.weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.places[part], self.gains[part]

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, ties to smaller ids."""
        lists = [(times, *self.postings(term)) for term, times in query.terms]
        most = [times * int(gains.max(initial=0)) for times, _, gains in lists]
        scores = np.zeros(len(self.doc_ids), np.int64)
        to_come, at = sum(most), 0
        threshold = 0
        while at < len(lists) and to_come >= threshold:
            times, places, gains = lists[at]
            scores[places] += times * gains
            to_come -= most[at]
            at += 1
            if len(scores) > k:
                threshold = max(1, int(np.partition(scores, -k)[-k]))
        held = np.flatnonzero(scores)
        held = held[scores[held] + to_come >= threshold]
        for times, places, gains in lists[at:]:
            if len(places):
                found = np.minimum(np.searchsorted(places, held), len(places) - 1)
                scores[held] += np.where(places[found] == held, times * gains[found], 0)
        chosen = held[np.lexsort((self.id_order[held], -scores[held]))[:k]]
        return chosen, scores[chosen]


def blocks(batches: Iterable[pa.RecordBatch], stats: Statistics) -> Iterator[Block]:
    """Blocks of the index rows, each of some two million postings."""
    parts: list[pa.RecordBatch] = []
    postings = 0

    def joined() -> Block:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        size = np.diff(rows["terms"].offsets.to_numpy())
        return Block(rows["doc_id"], rows["n_words"].to_numpy(), np.repeat(np.arange(len(size)), size),
                     rows["terms"].flatten().to_numpy(), rows["counts"].flatten().to_numpy().astype(np.int64), stats)

    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            parts.append(part)
            postings += len(part["terms"].flatten())
            if postings >= BLOCK_POSTINGS:
                yield joined()
                parts, postings = [], 0
    if parts:
        yield joined()


def index_words(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For each document the number of its words and the count of each that is in ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for ids, texts in text_slices(batches):
            lengths, offsets, found, counts = [], [0], [], []
            for content in texts:
                own = words(content)
                times = Counter(own)
                held = sorted((known[w], times[w]) for w in times.keys() & known.keys())
                found += [t for t, _ in held]
                counts += [c for _, c in held]
                lengths.append(len(own))
                offsets.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int32()))],
                names=["doc_id", "n_words", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, INDEX_SCHEMA)


def search_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Hits of each block of documents for ``items`` (item_id, content), which the driver holds."""
    spark = docs.sparkSession
    texts = {r["item_id"]: Counter(words(bytes(r["content"]))) for r in items.collect()}
    terms = {w: i for i, w in enumerate(sorted(set().union(*texts.values())))}
    path = fresh_output_dir(spark, "word_index") + "/index"
    index_words(docs, terms).write.parquet(path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)

    size = index.agg(F.count_if(F.col("n_words") > 0).alias("documents"), F.sum("n_words").alias("all_words")).first()
    n = size["documents"]
    holders = np.zeros(len(terms), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    queries = [Query(item, sorted(((terms[w], c) for w, c in held.items()), key=lambda t: (holders[t[0]], t[0])))
               for item, held in texts.items()]
    shared = spark.sparkContext.broadcast((queries, Statistics(n, size["all_words"] or 0, weights)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, stats = shared.value
        for block in blocks(batches, stats):
            for query in asked:
                places, scores = block.best(query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query.item_id] * len(places), pa.int64()), block.doc_ids.take(pa.array(places)),
                     pa.array(scores)], names=["item_id", "doc_id", "score"])

    return index.filter(F.size("terms") > 0).mapInArrow(search, HIT_SCHEMA)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    A word counts for more the fewer documents hold it, and for less the longer the document is.
    Documents that share no word with an item, or only words that nearly all documents hold, score 0
    and are left out.  Equal scores go by ascending doc_id.

    A null text has no words.  Repeated document rows count, and can be found, each time.  Rows of
    ``items`` with the same id are one query: equal texts count once, different ones are joined.
    Other columns are ignored, and an empty table on either side gives no rows.  Items are searched
    for in groups of about 32 MB of text, so their number is not bounded.
    """
    texts = (items.select(F.col(item_column).cast("long").alias("item_id"),
                          F.coalesce(F.col(item_text_column), F.lit("")).alias("text")).distinct()
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary").alias("content")))
    size = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    rows = id_and_text(docs, id_column, text_column)
    hits = None
    for group in range(groups):
        part = search_group(rows, texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), k)
        hits = part if hits is None else hits.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents of the corpus most like each benchmark passage."""
    return ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"))
