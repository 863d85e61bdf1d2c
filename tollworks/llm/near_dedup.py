"""Near duplicates by weighted overlap of word shingles.

Texts are compared by their runs of five words.  A run weighs as much as its words are rare
in the whole corpus, times the number of its occurrences in the text.  Improved consistent
weighted sampling draws 64 samples per text such that two texts share a sample with the
probability of their weighted Jaccard similarity.  Samples are banded to find candidates, and
each candidate pair is verified by the similarity itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table, text_slices
from tollworks.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 16, 4
BLOCK_TEXTS = 250
WORD_SLOTS = 1 << 18
MARKS = ".,;:!?*#$%&|()[]\"'-"


class Shingler:
    """Turns texts into sorted distinct shingles with their weights."""

    def __init__(self, remember: int = 400_000):
        self.known: dict[str, int] = {}
        self.remember = remember

    def _hash(self, word: str) -> int:
        if len(self.known) >= self.remember:
            self.known.clear()
        plain = word.strip(MARKS).lower() or word
        code = self.known[word] = int.from_bytes(hashlib.blake2b(plain.encode(), digest_size=8).digest(), "little")
        return code

    def words(self, text: str) -> np.ndarray:
        known, new = self.known, self._hash
        return np.array([known[w] if w in known else new(w) for w in text.split()], np.uint64)

    def shingles(self, words: list[np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles of each text as 48-bit numbers, ordered within each text; their weights; and
        where each text begins.  A text of fewer than five words is one shingle, and an empty one none."""
        lengths = np.array([len(w) for w in words])
        padded = [np.pad(w, (0, SHINGLE_WORDS - len(w))) if 0 < len(w) < SHINGLE_WORDS else w for w in words]
        counts = np.where(lengths, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
        flat = np.concatenate((*padded, np.zeros(SHINGLE_WORDS, np.uint64)))
        rare = rarity[(flat % np.uint64(WORD_SLOTS)).astype(np.int64)]
        mixed, weight = np.zeros(len(flat) - SHINGLE_WORDS, np.uint64), np.zeros(len(flat) - SHINGLE_WORDS)
        for i in range(SHINGLE_WORDS):
            mixed = (mixed ^ flat[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            weight += rare[i:i + len(mixed)]
        sizes = np.array([len(w) for w in padded])
        text_of = np.repeat(np.arange(len(words)), counts)
        first = np.cumsum(sizes) - sizes
        at = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text_of]
        keys = (text_of.astype(np.uint64) << np.uint64(48)) | (mixed[at] >> np.uint64(16))
        order = np.argsort(keys)
        keys, weight = keys[order], weight[at][order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        times = np.diff(np.r_[starts, len(keys)])
        distinct = keys[starts]
        bounds = np.searchsorted(distinct >> np.uint64(48), np.arange(len(words) + 1).astype(np.uint64))
        return distinct & np.uint64((1 << 48) - 1), weight[starts] * times, bounds


class WeightedSampler:
    """Consistent weighted samples: for each of ``BANDS * BAND_SAMPLES`` draws, the shingle and
    quantised weight that come out smallest, as one number.

    The random variables of a shingle are taken from a table by bits of its hash, and the rest
    of the hash is added far behind the decimal point, so different shingles never tie.
    """

    SIZE = 1 << 16

    def __init__(self):
        draw = np.random.default_rng(1)
        self.step = draw.gamma(2, 1, self.SIZE)
        self.log_c = np.log(draw.gamma(2, 1, self.SIZE)) - self.step
        self.shift = draw.random(self.SIZE)
        self.factors = draw.integers(1, 1 << 63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Band keys of each text that has shingles: one row of ``BANDS`` integers."""
        starts = bounds[:-1][np.diff(bounds) > 0]
        log_weight = np.log(weights)
        keys = np.zeros((len(starts), BANDS), np.uint64)
        for i, factor in enumerate(self.factors):
            mixed = shingles * factor
            slot = (mixed >> np.uint64(48)).astype(np.int64)
            step, shift = self.step[slot], self.shift[slot]
            value = self.log_c[slot] - step * (np.floor(log_weight / step + shift) - shift)
            value += (mixed & np.uint64(0xFFFFFFFF)).astype(np.float64) * 1e-15
            smallest = np.minimum.reduceat(value, starts).view(np.uint64)
            band = i // BAND_SAMPLES
            keys[:, band] = (keys[:, band] ^ smallest) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 1)
            keys[:, band] ^= keys[:, band] >> np.uint64(31)
        return keys.view(np.int64)


@lru_cache(maxsize=1)
def shingler() -> Shingler:
    """One for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return Shingler()


def word_rarity(docs: DataFrame) -> np.ndarray:
    """log(1 + documents / documents with the word) by hash slot of the word, over the whole corpus.

    The number of slots is fixed, so this table has the same size for any corpus.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(WORD_SLOTS + 1, np.int64), 0
        for ids, texts in text_slices(batches):
            total += len(ids)
            slots = [np.unique(shingler().words(t) % np.uint64(WORD_SLOTS)) for t in texts]
            found[:-1] += np.bincount(np.concatenate(slots).astype(np.int64), minlength=WORD_SLOTS)
        found[-1] = total
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(found[used])], names=["slot", "n"])

    counted = docs.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(WORD_SLOTS + 1)
    found[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return np.log1p(found[-1] / np.maximum(found[:-1], 1))


def band_keys(docs: DataFrame, rarity) -> DataFrame:
    """doc_id, copy_key (digest of the word sequence) and the band keys of every text."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for ids, texts in text_slices(batches, 200):
            words = [shingler().words(t) for t in texts]
            shingles, weights, bounds = shingler().shingles(words, rarity.value)
            rows = iter(sampler.bands(shingles, weights, bounds).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([hashlib.md5(w.tobytes()).digest() for w in words]),
                 pa.array([next(rows) if len(w) else [] for w in words], pa.list_(pa.int64()))],
                names=["doc_id", "copy_key", "bands"])

    return docs.mapInArrow(sample, "doc_id long, copy_key binary, bands array<long>")


def similarities(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each text in turn, its weighted Jaccard similarity to every later one."""
    distinct, at = np.unique(shingles, return_inverse=True)
    own, total = np.zeros(len(distinct)), np.add.reduceat(weights, bounds[:-1])
    for i, (start, end) in enumerate(zip(bounds[:-2], bounds[1:-1])):
        own[at[start:end]] = weights[start:end]
        common = np.add.reduceat(np.minimum(weights[end:], own[at[end:]]), bounds[i + 1:-1] - end)
        own[at[start:end]] = 0
        yield common / (total[i] + total[i + 1:] - common)


def band_cells(texts: DataFrame) -> DataFrame:
    """The texts (text_id, bands) of every band with several, dealt into cells in which all its pairs meet.

    A band is cut into blocks of about ``BLOCK_TEXTS``, and each two blocks make a cell, as does
    each block alone.  So a large band is compared in many tasks, and each of its pairs in one cell.
    """
    banded = materialize(texts.select("text_id", F.posexplode("bands").alias("place", "band")))
    sizes = banded.groupBy("place", "band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    return (banded.join(sizes, ["place", "band"])
            .withColumn("block", F.pmod(F.xxhash64("text_id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("text_id", "place", "band", "block", F.least("block", "other").alias("row"),
                    F.greatest("block", "other").alias("column")))


def compared(texts: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """Compare all texts that share a band, each pair once.

    Returns text_id, class_id (the smallest id it is linked to within a cell, directly or not)
    and n_links (similar texts found in that cell), for texts with a link.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 200)
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)))
        for (place, _, first, last), cell in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            once = {row[5]: row for row in cell}  # a document may be given in several rows
            *_, block, ids, bands, content = zip(*once.values())
            block, ids, bands = np.array(block), np.array(ids), np.array(bands)
            todo = np.triu(np.ones((len(ids), len(ids)), bool), 1)
            if first != last:
                todo &= block[:, None] != block
            for earlier in bands.T[:place]:  # an earlier band that two texts share has compared them
                todo &= earlier[:, None] != earlier
            used = np.flatnonzero(todo.any(axis=0) | todo.any(axis=1))
            if not len(used):
                continue
            ids, todo, content = ids[used], todo[np.ix_(used, used)], [content[i] for i in used]
            shingles = shingler().shingles([shingler().words(t) for t in content], rarity.value)
            classes, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for i, scores in enumerate(similarities(*shingles)):
                others = i + 1 + np.flatnonzero((scores >= threshold) & todo[i, i + 1:])
                if len(others):
                    links[i] += len(others)
                    links[others] += 1
                    joined = np.unique(classes[[i, *others]])
                    classes[np.isin(classes, joined)] = joined[0]
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(ids[classes[found]]), pa.array(links[found])],
                names=["text_id", "class_id", "n_links"])

    cell = ["place", "band", "row", "column"]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small in bytes, but much to compute
    content = docs.select(F.col("doc_id").alias("text_id"), "text")
    return (band_cells(texts).join(texts, "text_id").join(content, "text_id")
            .select(*cell, "block", "text_id", "bands", "text")
            .repartition(tasks, *cell).sortWithinPartitions(*cell, "text_id")
            .mapInArrow(compare, "text_id long, class_id long, n_links long"))


def connected(links: DataFrame) -> DataFrame:
    """Class of each linked id: the smallest id that its links lead to, directly or not (id, class_id)."""
    edges = materialize(links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"))))
    classes = materialize(edges.groupBy("id").agg(F.min("other").alias("other"))
                          .select("id", F.least("id", "other").alias("class_id")))
    while True:
        near = (edges.join(classes.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("class_id").alias("near")))
        lower = classes.join(near, "id").select("id", "class_id", F.least("class_id", "near").alias("lower"))
        beyond = classes.select(F.col("id").alias("lower"), F.col("class_id").alias("lowest"))
        moved = materialize(lower.join(beyond, "lower").select(
            "id", F.least("lower", "lowest").alias("class_id"), (F.col("class_id") > F.least("lower", "lowest")).alias("moved")))
        classes = moved.select("id", "class_id")
        if moved.filter("moved").isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per document: the class of texts that are alike, directly or through others.

    Returns doc_id, class_id (the smallest id of the class), kept (true for that document) and
    n_links (the other texts found to be similar to its own).  Case and the marks around words do not count; texts
    with the same words are copies, all texts without words included, and are never
    compared in pairs.  All different texts of a band are compared with each other, so the
    work on a band grows with the square of their number, spread over tasks.  Other columns are ignored, repeated rows share a class, and an empty table gives no rows.
    """
    docs = id_and_text(docs, id_column, text_column)
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(docs))
    sampled = materialize(band_keys(docs, rarity))
    texts = sampled.groupBy("copy_key").agg(F.min("doc_id").alias("text_id"), F.min("bands").alias("bands"))
    found = materialize(compared(texts, docs, rarity, threshold))

    counts = found.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    links = found.filter("text_id != class_id").select(F.col("text_id").alias("a"), F.col("class_id").alias("b"))
    classes = connected(links).withColumnRenamed("id", "text_id").join(counts, "text_id")
    text_class = (sampled.groupBy("copy_key").agg(F.min("doc_id").alias("text_id")).join(classes, "text_id", "left")
                  .select("copy_key", F.coalesce("class_id", "text_id").alias("class_id"),
                          F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return sampled.select("doc_id", "copy_key").join(text_class, "copy_key").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"), "n_links")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(table(spark, root, "documents"))
