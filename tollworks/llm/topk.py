"""Exact search for the vectors with the largest inner product, by a bit-sliced index.

Vector components become integers.  The index holds, for every component and every bit, a
bitmap with one bit per row.  The scores of a query for all rows of a block are the sum of
such bitmaps, added with bitwise operations only, and come out as bitmaps again, one per bit
of the score.  Reading those from the most significant down leaves the best rows; rows that
tie at the boundary are told apart by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.llm.corpus import table

HIT_SCHEMA = "query_id long, vec_id long, score long"
WORD_BITS = 64


def signed_digits(value: int) -> Iterator[tuple[int, int]]:
    """``value`` as a sum of few powers of two: (exponent, +1 or -1)."""
    exponent = 0
    while value:
        if value & 1:
            digit = 2 - (value & 3)
            yield exponent, digit
            value -= digit
        value >>= 1
        exponent += 1


class BitSlicedBlock:
    """Bitmaps of a block of integer vectors, whose rows are in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lowest = vectors.min(axis=0)
        above = (vectors - lowest).astype(np.uint64)
        rows = -(-len(ids) // WORD_BITS) * WORD_BITS
        self.all_rows = self._pack(np.ones(len(ids), bool), rows)
        self.slices: list[np.ndarray] = []
        self.of_component: list[list[int]] = []  # positions in ``slices`` by bit, lowest first
        for column in above.T:
            bits = int(column.max()).bit_length()
            self.of_component.append(list(range(len(self.slices), len(self.slices) + bits)))
            self.slices += [self._pack((column >> np.uint64(b)) & np.uint64(1), rows) for b in range(bits)]
        self.stack = np.array(self.slices) if self.slices else np.zeros((0, rows // WORD_BITS), np.uint64)

    @staticmethod
    def _pack(bits: np.ndarray, rows: int) -> np.ndarray:
        return np.packbits(np.pad(bits.astype(bool), (0, rows - len(bits))), bitorder="little").view(np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of each row's inner product less a constant, lowest bit first."""
        plain: dict[int, list[int]] = {}
        inverted: dict[int, list[int]] = {}  # minus a bit is its complement less one
        for factor, slices in zip(query.tolist(), self.of_component):
            for exponent, digit in signed_digits(factor):
                for bit, position in enumerate(slices):
                    (plain if digit > 0 else inverted).setdefault(exponent + bit, []).append(position)
        sums, carried, weight = [], [], 0
        while carried or weight <= max((*plain, *inverted), default=-1):
            terms = np.concatenate((self.stack[plain.get(weight, [])], ~self.stack[inverted.get(weight, [])], *carried))
            carried = []
            while len(terms) > 1:  # three bitmaps of one weight become one of it and one of the next
                if len(terms) == 2:
                    carried.append((terms[0] & terms[1])[None])
                    terms = (terms[0] ^ terms[1])[None]
                    break
                third = len(terms) // 3
                a, b, c = terms[:third], terms[third:2 * third], terms[2 * third:3 * third]
                either = a ^ b
                carried.append((a & b) | (either & c))
                terms = np.concatenate((either ^ c, terms[3 * third:]))
            sums.append(terms[0] if len(terms) else np.zeros_like(self.all_rows))
            weight += 1
        return sums

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def best(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Rows of the ``k`` highest scores, ties to smaller ids, without the query's own row."""
        equal = self.all_rows.copy()
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        for row in range(own.start, own.stop):
            equal[row // WORD_BITS] &= ~np.uint64(1 << (row % WORD_BITS))
        above = np.zeros_like(equal)
        for bitmap in reversed(self.score_slices(query)):
            higher = above | (equal & bitmap)
            if np.bitwise_count(higher).sum() > k:
                equal = equal & bitmap
            else:
                above, equal = higher, equal & ~bitmap
        rows = self._rows(above)
        return np.concatenate((rows, self._rows(equal)[:k - len(rows)]))


def usable(vector: Column) -> Column:
    """Not null, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def most_similar(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_rows: int = 1 << 14,
                 query_rows: int = 1 << 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    Components count as floor(scale * x).  Every usable row but the query's own is a
    candidate, ties go to the smaller id, and a query with fewer candidates gets them all.
    Vectors that are null or hold a null or non-finite component take no part, and shorter
    vectors count as padded with zeros.  Other columns are ignored; an empty table, or one
    without queries, gives no rows.

    Rows are indexed in blocks of about ``block_rows``, and each block meets the queries in
    groups of about ``query_rows``; only ``k`` rows per query and block go on from there.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), is_query.alias("is_query"),
                          F.col(vector_column).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"),
                     F.max(F.size("vector")).alias("width")).first()
    blocks, groups = max(1, -(-total["rows"] // block_rows)), max(1, -(-total["queries"] // query_rows))
    width = max(1, total["width"] or 0)
    rows = rows.select("vec_id", "is_query", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))

    def matrix(part: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(part), width), np.int64)
        for row, vector in zip(out, part["vector"]):
            row[:len(vector)] = vector
        return out

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values("vec_id", kind="stable")
        block = BitSlicedBlock(candidates["vec_id"].to_numpy(), matrix(candidates))
        hits = []
        for query_id, query in zip(queries["vec_id"], matrix(queries)):
            best = block.best(query_id, query, k)
            hits.append(pd.DataFrame({"query_id": query_id, "vec_id": block.ids[best],
                                      "score": block.vectors[best] @ query}))
        return pd.concat(hits)

    spread = F.xxhash64("vec_id")
    candidates = rows.select("vec_id", "vector", F.pmod(spread, F.lit(blocks)).alias("block"),
                             F.explode(numbers(groups)).alias("query_group"))
    queries = rows.filter("is_query").select(
        "vec_id", "vector", F.explode(numbers(blocks)).alias("block"),
        F.pmod(spread, F.lit(groups)).alias("query_group"))
    hits = (candidates.groupBy("block", "query_group").cogroup(queries.groupBy("block", "query_group"))
            .applyInPandas(search, HIT_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them."""
    return most_similar(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
