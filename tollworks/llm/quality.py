"""Score documents for quality by the labels of their nearest labelled neighbours.

Terms of a text are its words (hashed), the shapes of its words (capitals, digits and marks
that surround them) and the share of words that repeat the one before.  A truncated singular value decomposition
of the labelled documents' weighted terms gives a latent-semantic space.  The labelled
vectors, of which there is a bounded number, are sent to every task; each document is compared
with all of them by cosine, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table, text_slices

WORDS, SHAPES, REPEATS = 2048, 1024, 32
TERMS = WORDS + SHAPES + REPEATS
LETTERS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"),
           (re.compile(r"\d+"), lambda m: "0"), (re.compile(r"(.)\1+"), lambda m: m[1]))


def word_shape(word: str) -> str:
    """``Hello,`` is ``a,``; ``WORLD!!`` is ``A!``; ``v12`` is ``a0``."""
    for pattern, to in LETTERS:
        word = pattern.sub(to, word)
    return word[:8]


class TermCounter:
    """Counts of a text's terms as a vector of ``TERMS`` numbers, each as log(1 + count)."""

    def __init__(self, remember: int = 400_000):
        self.known: dict[str, int] = {}
        self.remember = remember

    def _index(self, word: str) -> int:
        if len(self.known) >= self.remember:
            self.known.clear()
        shape = crc32(word_shape(word).encode()) % SHAPES
        plain = word.strip(".,;:!?*#$%&|()[]\"'-").lower()
        code = self.known[word] = shape * WORDS + crc32(plain.encode()) % WORDS
        return code

    def vector(self, text: str) -> np.ndarray:
        known, index = self.known, self._index
        codes = np.array([known[w] if w in known else index(w) for w in text.split()], np.int64)
        counts = np.zeros(TERMS, np.float32)
        if len(codes):
            counts[:WORDS] = np.bincount(codes % WORDS, minlength=WORDS)
            counts[WORDS:WORDS + SHAPES] = np.bincount(codes // WORDS, minlength=SHAPES)
            repeated = int((codes[1:] == codes[:-1]).sum())
            counts[WORDS + SHAPES + repeated * (REPEATS - 1) // len(codes)] = len(codes)
            np.log1p(counts, out=counts)
        return counts


@dataclass
class NeighbourModel:
    """``space`` projects weighted terms; ``vectors`` are the labelled documents there, of length one."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.space
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, each weighted by its cosine; among
        all of them for a text without terms, which is near to none."""
        cosines = self.project(terms) @ self.vectors.T
        nearest = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
        near = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(terms.any(axis=1), near, self.labels.mean())


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15) -> NeighbourModel:
    """Learn the latent space by a randomized decomposition with a fixed seed."""
    present = (terms > 0).sum(axis=0)
    weight = (np.log((1 + len(terms)) / (1 + present)) + 1).astype(np.float32)
    weighted = terms * weight
    probe = np.random.default_rng(0).standard_normal((weighted.shape[1], dimensions + 16), np.float32)
    basis = np.linalg.qr(weighted @ probe)[0]
    for _ in range(4):
        basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0]
    directions = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:dimensions]
    model = NeighbourModel(weight[:, None] * directions.T, np.empty(0), labels.astype(np.float32),
                           min(neighbours, len(labels)))
    model.vectors = model.project(terms)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int,
                    label_column: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """Terms and labels of at most ``per_label`` documents of either label, chosen by a hash of the id."""
    order = F.xxhash64("doc_id")
    marked = labels.select("doc_id", F.col(label_column).alias("label"))
    chosen = marked.filter("label = 0").orderBy(order, "doc_id").limit(per_label).unionByName(
        marked.filter("label = 1").orderBy(order, "doc_id").limit(per_label))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter()
        for batch in batches:
            vectors = [counter.vector(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(vectors)],
                                             names=["doc_id", "label", "terms"])

    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
            .mapInArrow(count, "doc_id long, label int, terms binary").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["terms"]))
    terms = np.frombuffer(b"".join(r["terms"] for r in rows), np.float32).reshape(-1, TERMS)
    return terms, np.array([r["label"] for r in rows], np.float32)


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, per_label: int = 2000,
                  dimensions: int = 64, neighbours: int = 15) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher for better texts) and predicted (1 from 0.5 up).

    The model learns from the rows of ``labels`` (doc_id, quality) that have a document in
    ``labelled``, at most ``per_label`` of either quality; that bound is also what is sent to
    every task.  Only the text is used.  A null or empty text has no terms and gets the share
    of label 1 among all labelled documents.  Without any labelled document every score is 0.5.
    Repeated rows each give a row, other columns are ignored, and an empty table gives no rows.
    """
    terms, marks = labelled_sample(labelled, labels, per_label)
    if not len(marks):
        return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.lit(0.5).alias("score"),
                           F.lit(1).alias("predicted"))
    model = docs.sparkSession.sparkContext.broadcast(fit(terms, marks, dimensions, neighbours))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter()
        for ids, texts in text_slices(batches, 256):
            scores = model.value.score(np.stack([counter.vector(t) for t in texts])).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.clip(scores, 0, 1)), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double, predicted int")


def is_held_out(doc_id) -> F.Column:
    """A third of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the whole corpus, with a third of the labels held out for evaluation."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = score_quality(docs, docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
