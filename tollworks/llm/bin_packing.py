"""Pack tokenized documents into as few sequences as possible without cutting those that fit one.

Only a document longer than a sequence is cut.  Its full pieces fill sequences of their own; the
ends and all shorter documents are packed by a genetic algorithm that works on whole sequences.
They are dealt out by a hash into shards of bounded size, and several islands breed packings of
each shard.  A child takes well-filled sequences of one parent unchanged; those sequences of the other
that share a document with them are dissolved, and the documents set free go where they fit best.
Between epochs each island passes its best packing on to the next island.  A shard is done once it needs no
more sequences than its tokens fill.

Texts are read once.  Only lengths and numbers of pieces take part in shuffles.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table, text_slices
from tollworks.llm.packing import ID_BYTES, WORD_VOCABULARY, tokenizer_of
from tollworks.session import fresh_output_dir, materialize

CUT_SCHEMA = "number long, doc_id long, piece int, start long, length long, ids_crc32 long"
STATE_SCHEMA = "shard long, island int, numbers array<long>, lengths array<int>, bins array<int>, n_bins int, least int"
PLACE_SCHEMA = "number long, sequence_id long, offset long"
SHARD_PIECES = 16_384
BIN_BITS = 20  # a shard has fewer sequences than 2^20

Sequence = tuple[int, tuple[int, ...]]  # free room and pieces; never changed, so that packings can share it
Packing = list[Sequence]


def best_fit(packing: Packing, pieces: Iterable[int], lengths: list[int], capacity: int) -> Packing:
    """Add each piece to the fullest sequence that has room for it, or to a new one."""
    by_room: list[list[tuple[int, ...]]] = [[] for _ in range(capacity + 1)]
    for room, held in packing:
        by_room[room].append(held)
    rooms = sum(1 << room for room, found in enumerate(by_room) if found)  # bit r: some sequence has room r
    for piece in pieces:
        length = lengths[piece]
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, held = capacity, ()
        by_room[room - length].append((*held, piece))
        rooms |= 1 << (room - length)
    return [(room, held) for room, found in enumerate(by_room) for held in found]  # fullest first


def cost(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better, then uneven ones: their room is in one place."""
    return len(packing), -sum(room * room for room, _ in packing)


class Island:
    """A population of packings of the same pieces, each with its cost."""

    def __init__(self, lengths: list[int], capacity: int, seed: str):
        self.lengths, self.capacity = lengths, capacity
        self.random = random.Random(seed)
        self.least = -(-sum(lengths) // capacity)
        self.population: list[tuple[tuple[int, int], Packing]] = []

    def longest_first(self, pieces: Iterable[int], jitter: float = 0.0) -> list[int]:
        if jitter:
            return sorted(pieces, key=lambda p: -self.lengths[p] * (1 + jitter * self.random.random()))
        return sorted(pieces, key=self.lengths.__getitem__, reverse=True)

    def settle(self, immigrants: list[list[int]], size: int, jitter: float = 0.3) -> None:
        """Immigrants (the sequence of each piece) and new packings; without immigrants the first
        is by decreasing length."""
        for bins in immigrants:
            held: dict[int, list[int]] = {}
            for piece, number in enumerate(bins):
                held.setdefault(number, []).append(piece)
            packing = sorted((self.capacity - sum(map(self.lengths.__getitem__, h)), tuple(h)) for h in held.values())
            self.population.append((cost(packing), packing))
        while len(self.population) < size and not self.done:
            order = self.longest_first(range(len(self.lengths)), jitter if self.population else 0.0)
            packing = best_fit([], order, self.lengths, self.capacity)
            self.population.append((cost(packing), packing))

    @property
    def best(self) -> Packing:
        return min(self.population, key=itemgetter(0))[1]

    @property
    def done(self) -> bool:
        return any(count <= self.least for (count, _), _ in self.population)

    def cross(self, receiver: Packing, giver: Packing) -> Packing:
        """``receiver`` with some of the fuller half of the giver's sequences."""
        fuller = giver[:max(1, len(giver) // 2)]
        child = [sequence for sequence in fuller if self.random.random() < 0.5] or fuller[:1]
        taken = set(chain.from_iterable(held for _, held in child))
        free: list[int] = []
        for sequence in receiver:
            if taken.isdisjoint(sequence[1]):
                child.append(sequence)
            else:
                free += [p for p in sequence[1] if p not in taken]
        return best_fit(child, self.longest_first(free), self.lengths, self.capacity)

    def evolve(self, generations: int) -> None:
        for _ in range(generations):
            if self.done or len(self.population) < 2:
                return
            (_, receiver), (_, giver) = self.random.sample(self.population, 2)
            child = self.cross(receiver, giver)
            worst = max(range(len(self.population)), key=lambda i: self.population[i][0])
            if cost(child) < self.population[worst][0]:
                self.population[worst] = cost(child), child


def as_bins(packing: Packing, pieces: int) -> np.ndarray:
    bins = np.empty(pieces, np.int32)
    for number, (_, held) in enumerate(packing):
        bins[list(held)] = number
    return bins


def cut_documents(docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None) -> DataFrame:
    """The pieces of each document: full ones, then what is left.  ``number`` is unique."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
        number = TaskContext.get().partitionId() << 36
        for ids, texts in text_slices(batches):
            rows = []
            for doc_id, tokens in zip(ids, tokenizer.encode(texts)):
                tokens += end
                for piece, at in enumerate(range(0, len(tokens), capacity * ID_BYTES)):
                    part = tokens[at:at + capacity * ID_BYTES]
                    rows.append((number, doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
                    number += 1
            names = [c.split()[0] for c in CUT_SCHEMA.split(", ")]
            types = [pa.int32() if name == "piece" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.mapInArrow(cut, CUT_SCHEMA)


def bred_packings(pieces: DataFrame, capacity: int, islands: int, epochs: int, population: int, generations: int,
                  shard_pieces: int) -> DataFrame:
    """The sequence and offset of each piece (number, length): number, sequence_id, offset."""
    shards = 1 + pieces.count() // shard_pieces
    gathered = pieces.groupBy(F.pmod(F.xxhash64("number"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("number", F.col("length").cast("int").alias("length")))).alias("held"))
    state = gathered.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                            F.col("held.number").alias("numbers"), F.col("held.length").alias("lengths"),
                            F.lit(None).cast("array<int>").alias("bins"))

    def epoch_of(epoch: int):
        def breed(packings: pd.DataFrame) -> pd.DataFrame:
            first = packings.iloc[0]
            island = Island(first["lengths"].tolist(), capacity, f"{first['shard']}:{first['island']}:{epoch}")
            island.settle([b.tolist() for b in packings["bins"] if b is not None], population)
            island.evolve(generations)
            best = island.best
            return pd.DataFrame({
                "shard": [first["shard"]], "island": [first["island"]], "numbers": [first["numbers"]],
                "lengths": [first["lengths"]], "bins": [as_bins(best, len(first["lengths"]))],
                "n_bins": [len(best)], "least": [island.least]})
        return breed

    for epoch in range(epochs):
        if epoch:
            open_shards = state.groupBy("shard").agg(F.min(F.col("n_bins") - F.col("least")).alias("above")).filter("above > 0")
            if open_shards.isEmpty():
                break
            # The best packing stays and also moves on to the next island.
            state = state.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % islands)))
        state = materialize(state.groupBy("shard", "island").applyInPandas(epoch_of(epoch), STATE_SCHEMA))

    best = state.groupBy("shard").agg(F.min_by(F.struct("numbers", "lengths", "bins"), F.struct("n_bins", "island")).alias("b"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, numbers, lengths, bins = (c.slice(row, 1) for c in batch.columns)
                numbers, lengths, bins = (c.flatten().to_numpy() for c in (numbers, lengths, bins))
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order], dtype=np.int64) - lengths[order]
                starts = np.searchsorted(bins[order], bins[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[order]), pa.array((shard[0].as_py() << BIN_BITS) + bins[order].astype(np.int64)),
                     pa.array(before - before[starts])], names=["number", "sequence_id", "offset"])

    return best.select("shard", "b.numbers", "b.lengths", "b.bins").mapInArrow(place, PLACE_SCHEMA)


def pack_whole(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0, islands: int = 3,
               epochs: int = 3, population: int = 6, generations: int = 30, shard_pieces: int = SHARD_PIECES,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, piece (from 0), start, length, ids_crc32, sequence_id, offset.

    A document is the token ids of its text and ``end_id``.  It is one piece if it fits a sequence
    of ``capacity`` tokens; otherwise all its pieces but the last are full.  ``ids_crc32`` is of the
    piece's ids as little-endian 32-bit integers; ``offset`` is its place in the sequence, without gaps.

    A null or empty text is its end token alone.  Repeated rows are packed like any others, other
    columns are ignored, and an empty table gives no rows.  ``vocabulary`` is the path of a tokenizer
    file on every machine; by default it is looked for in TOKENIZER_DIR.
    """
    path = fresh_output_dir(docs.sparkSession, "bin_packing") + "/pieces"
    cut_documents(id_and_text(docs, id_column, text_column), capacity, end_id, vocabulary).write.parquet(path)
    pieces = docs.sparkSession.read.schema(CUT_SCHEMA).parquet(path)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    shorter = pieces.filter(F.col("length") < capacity)
    placed = bred_packings(shorter.select("number", "length"), capacity, islands, epochs, population, generations, shard_pieces)
    return full.select(*columns).unionByName(shorter.join(placed, "number").select(*columns))


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus in as few sequences of 2,048 tokens as possible."""
    return pack_whole(table(spark, root, "documents"))
