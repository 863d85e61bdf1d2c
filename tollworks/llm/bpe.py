"""Byte-level BPE: token ids of texts under a public rank file, and back to bytes.

The merges are not applied word by word.  Each task keeps the distinct words that it has not
met before, holds an index from each mergeable pair to the positions where it occurs, and
replays the merges in rank order over all those words at once.  A merge touches only its own
positions and enters the pairs that it forms with their neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tollworks.llm.corpus import id_and_text, table, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the rank files split a text before merging; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
ID_BYTES = 4


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Which two tokens merge into which: the rank of the joined bytes, for every pair of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {ranks[token[:i]] * self.size + ranks[token[i:]]: rank for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(merged), np.int64)
        self.ranks = np.array([merged[p] for p in self.pairs.tolist()], np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, -1 where the two do not merge."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)


def distinct(positions: np.ndarray) -> np.ndarray:
    positions = np.sort(positions)
    return positions[np.r_[True, positions[1:] != positions[:-1]]] if len(positions) else positions


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of each word (not empty) as little-endian 32-bit integers, from one pass over the merges in rank order.

    All words lie in one array of positions; ``after`` and ``before`` skip the positions that
    merges have used up.  ``where`` is the inverted index, from the rank of a merged pair to
    the positions of its left parts.  Where equal merges overlap, the leftmost goes first.
    """
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    tokens = table.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    after[ends - 1] = before[ends - lengths] = -1

    where: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(left: np.ndarray) -> None:
        left = left[left >= 0]
        left = left[after[left] >= 0]
        ranks = table.lookup(tokens[left], tokens[after[left]])
        left, ranks = left[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        left, ranks = left[order], ranks[order]
        bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                rank = int(ranks[start])
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(waiting, rank)
                where[rank].append(left[start:end])

    enter(np.arange(len(tokens)))
    while waiting:
        rank = heapq.heappop(waiting)
        left = distinct(np.concatenate(where.pop(rank)))
        left = left[(tokens[left] >= 0) & (after[left] >= 0)]
        left = left[table.lookup(tokens[left], tokens[after[left]]) == rank]
        if not len(left):
            continue  # merges of lower rank took these parts
        index = np.arange(len(left))
        apart = np.r_[True, after[left[:-1]] != left[1:]]
        left = left[(index - np.maximum.accumulate(np.where(apart, index, 0))) % 2 == 0]
        right = after[left]
        beyond = after[right]
        tokens[left], tokens[right] = rank, -1
        after[left] = beyond
        before[beyond[beyond >= 0]] = left[beyond >= 0]
        enter(distinct(np.concatenate((before[left], left))))

    left_over = tokens >= 0
    ids = tokens[left_over].astype("<u4").tobytes()
    stops = (np.cumsum(left_over)[ends - 1] * ID_BYTES).tolist()
    return [ids[start:stop] for start, stop in zip([0, *stops], stops)]


class ByteBpe:
    """Encoder and decoder for one rank file.  Remembers the ids of up to ``remember`` distinct pieces of text."""

    #: A space before a visible character always starts a new match of the split pattern.
    PIECES = re.compile(r"(?= [^\s\x1c-\x1f])")

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, remember: int = 1_500_000):
        self.ranks = read_ranks(path)
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.table = MergeTable(self.ranks)
        self.split = regex.compile(pattern)
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _learn(self, pieces: list[str]) -> None:
        matches = [self.split.findall(p) for p in pieces]
        new = [w for w in set(chain.from_iterable(matches)) if w not in self.words]
        if new:
            ids = replay_merges([w.encode() for w in new], self.table)
            self.words.update(zip(new, ids))
        self.known.update((piece, b"".join(map(self.words.__getitem__, found))) for piece, found in zip(pieces, matches))

    def encode(self, texts: list[str]) -> list[memoryview]:
        """Ids of each text, as unsigned 32-bit integers."""
        pieces = [self.PIECES.split(t) for t in texts]
        needed = set().union(*pieces)
        if len(self.known) + len(self.words) > self.remember:
            self.known.clear()
            self.words.clear()
        self._learn([p for p in needed if p not in self.known])
        return [memoryview(b"".join(map(self.known.__getitem__, p))).cast("I") for p in pieces]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def codec_of(path: str) -> ByteBpe:
    """One codec for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text: doc_id and ids (array of int).

    A null or empty text has no ids.  Repeated rows each give a row, other columns are
    ignored, and an empty table gives no rows.  ``rank_file`` is a path that every machine
    can open; by default it is looked for in TOKENIZER_DIR.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([x.tolist() for x in codec.encode(texts)], pa.list_(pa.int32()))],
                names=["doc_id", "ids"])

    return id_and_text(docs, id_column, text_column).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The bytes that each row's ids stand for: doc_id and content.  Null ids give empty content."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        for ids, tokens in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([codec.decode(t or ()) for t in tokens], pa.binary())],
                names=["doc_id", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, content binary")


def round_trip(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and return digests of both results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space) and
    decoded_sha256, for checking a corpus against another tokenizer without storing its ids.
    Nulls, repeated rows and empty tables are treated as in :func:`encode_texts`.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        decimal = {rank: str(rank) for rank in codec.bytes_of}
        for doc_ids, texts in text_slices(batches, 2500):
            rows = []
            for view in codec.encode(texts):
                ids = view.tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest()))
            n, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs, id_column, text_column).mapInArrow(digest, ENCODED_SCHEMA)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    return round_trip(table(spark, root, "documents"))
