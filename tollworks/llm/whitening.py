"""Whiten embeddings: uncorrelated components of variance one, from exact covariances.

The covariance of two dimensions follows from variances alone, since
var(a + b) = var(a) + var(b) + 2 cov(a, b).  So Spark sums squares of centred whole numbers, one
sum for each dimension and one for each pair of dimensions added up.  Integer sums have no
rounding and do not depend on the order of rows or tasks.  What reaches the driver grows with the
square of the vectors' width only, and is taken apart into eigenvectors there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import table
from tollworks.llm.topk import usable

#: Entries beyond this size count as this size, so that sums of squares fit a decimal of 38 digits.
LARGEST_ENTRY = 2.0 ** 30
INT64_LIMIT = 1 << 62
BATCH_ROWS = 4096
#: Eigenvalues below this share of the largest are rounding, not variance.
NO_VARIANCE = 1e-11
WHITE_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_numbers(vectors: pa.Array, width: int, scale: int, offset: int) -> np.ndarray:
    """A row of floor(scale * entry) + offset for each vector; missing entries at the end count as 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    entries = np.clip(vectors.flatten().to_numpy(zero_copy_only=False), -LARGEST_ENTRY, LARGEST_ENTRY)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(entries * scale).astype(np.int64)
    return out + offset


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def roomy(values: np.ndarray, largest_sum: int) -> np.ndarray:
    """The values as Python integers where a sum over them could pass 64 bits."""
    return values if largest_sum < INT64_LIMIT else values.astype(object)


def pair_sums(centred: np.ndarray) -> list[int]:
    """Sums of squares for each dimension i, then for i + j with every later dimension j, in order."""
    largest = int(np.abs(centred).max(initial=0))
    columns = roomy(np.ascontiguousarray(centred.T), len(centred) * (2 * largest) ** 2)
    sums: list[int] = []
    for i, column in enumerate(columns):
        together = columns[i:] + column
        together[0] = column
        sums += (together * together).sum(axis=1).tolist()
    return sums


@dataclass
class Whitening:
    """``projection`` turns a vector less its mean into components of variance one."""

    n: int
    sums: list[int]
    centre: np.ndarray     # the mean of each dimension, rounded down
    remainder: np.ndarray  # what its sum exceeds n times the centre by
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, centred: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * x - sum)^2 for each row."""
        largest = self.n * (int(np.abs(centred).max(initial=0)) + 1)
        off = roomy(centred, centred.shape[1] * largest ** 2) * self.n - self.remainder
        return (off * off).sum(axis=1).tolist()


def covariances(n: int, sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from sums of centred values and of squares of their pairwise sums.

    Differences are taken between whole numbers; each entry is rounded once, at the end.
    """
    width = len(sums)

    def variance(i: int, j: int) -> int:
        """n^2 times the variance of dimension i (i = j) or of i + j."""
        total = sums[i] if i == j else sums[i] + sums[j]
        return n * squares[i, j] - total * total

    out = np.empty((width, width))
    alone = [variance(i, i) for i in range(width)]
    for i in range(width):
        out[i, i] = alone[i] / (n * n)
        for j in range(i + 1, width):
            out[i, j] = out[j, i] = (variance(i, j) - alone[i] - alone[j]) / (2 * n * n)
    return out


def fit_whitening(rows: DataFrame, components: int, scale: int, offset: int) -> Whitening | None:
    """Learn from all ``rows`` (vec_id, vector); None where there are none."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], size["width"]
    if not n or not width:
        return None

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * width
        for part in slices(batches):
            sums = [a + b for a, b in zip(sums, whole_numbers(part["vector"], width, scale, offset).sum(axis=0).tolist())]
        yield numbered(sums)

    def numbered(sums: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))],
            names=["place", "total"])

    def added(task) -> list[int]:
        parts = rows.select("vector").mapInArrow(task, "place int, total decimal(38,0)")
        found = parts.groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
        return [int(r["total"]) for r in sorted(found, key=lambda r: r["place"])]

    sums = added(totals)
    centre = np.array([s // n for s in sums], np.int64)

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [0] * (width * (width + 1) // 2)
        for part in slices(batches):
            found = [a + b for a, b in zip(found, pair_sums(whole_numbers(part["vector"], width, scale, offset) - centre))]
        yield numbered(found)

    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    remainder = [s - n * int(c) for s, c in zip(sums, centre)]
    matrix = covariances(n, remainder, dict(zip(pairs, added(squares))))
    values, vectors = np.linalg.eigh(matrix)
    order = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * values[-1] and values[i] > 0]
    projection = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(projection.T @ matrix @ projection - np.eye(len(order))).max(initial=0.0)
    explained = values[order] / np.trace(matrix) if order else np.empty(0)
    return Whitening(n, sums, centre, np.array(remainder), projection, explained, float(error))


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and leading component, with the vector's whitened value there.

    Entries count as floor(scale * entry) + offset.  Returns vec_id, component (from 1, by falling
    variance), n (vectors learned from), deviation (the exact sum over dimensions of
    (n * x - sum of x)^2), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened values is from the identity matrix).

    Vectors that are null or hold a null or non-finite entry are left out.  Shorter vectors count as
    ended by zeros, and entries beyond 2^30 as 2^30.  Repeated rows count each time and give rows
    each time.  Directions without variance are no components: equal vectors, a single one or an
    empty table give no rows.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    model = fit_whitening(rows, components, scale, offset)
    if model is None or not len(model.explained):
        return vectors.sparkSession.createDataFrame([], WHITE_SCHEMA)
    count, width = len(model.explained), len(model.sums)
    names = [c.split()[0] for c in WHITE_SCHEMA.split(", ")]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            centred = whole_numbers(part["vector"], width, scale, offset) - model.centre
            white = (centred - model.remainder / model.n) @ model.projection
            rows = len(centred)
            deviation = pa.array([Decimal(d) for d in model.deviations(centred)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"].take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, model.n)), deviation.take(each), pa.array(white.ravel()),
                 pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * count, model.identity_error))],
                names=names)

    return rows.mapInArrow(project, WHITE_SCHEMA)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding.

    ``deviation`` is null where it passes 64 bits; ``exact_deviation`` always holds it.
    """
    found = whiten(table(spark, root, "embeddings")).withColumnRenamed("deviation", "exact_deviation")
    return found.select("vec_id", "component", "n", F.expr("try_cast(exact_deviation AS long)").alias("deviation"),
                        "whitened", "explained", "identity_error", "exact_deviation")
