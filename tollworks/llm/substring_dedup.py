"""Remove passages that an earlier document already holds, byte for byte.

A passage is repeated where a string of 50 bytes also starts in a document with a smaller id.
Each such string is dealt out by its anchor, the 12 bytes in it with the smallest hash, so
equal strings meet in one shard, and neighbouring strings with one anchor travel as one
segment.  Bytes that are frequent in the corpus become an anchor only where a string has no
others, so a phrase that most documents hold does not gather its surroundings in one shard.  A shard drops anchors that only one document has, sorts the remaining strings so
that equal ones are neighbours, and compares neighbours byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import id_and_text, table, text_slices

ANCHOR = 12
SLICE_BYTES = 2_000_000
#: Strings compared at a time within a shard; those of one anchor stay together.
STRINGS_AT_ONCE = 1_000_000
#: Byte sequences are counted in this many slots by their hash, whatever the size of the corpus.
COUNT_SLOTS = 1 << 20
#: Counts are added up in this many blocks of neighbouring slots.
COUNT_BLOCKS = 64
#: A slot is frequent from this count on, and from this many times the mean of all slots.
FREQUENT, FREQUENT_TIMES = 10_000, 16
SEGMENT_SCHEMA = "shard int, ids binary, starts binary, lengths binary, anchors binary, content binary"
RANGE_SCHEMA = "doc_id long, start long, stop long"


def anchor_hash(content: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes at each position."""
    words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    if isinstance(at, slice):
        first, second = words[:8 - ANCHOR], words[ANCHOR - 8:]
    else:
        first, second = words[at], words[at + ANCHOR - 8]
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def count_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (COUNT_SLOTS - 1)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts with all their first bytes in front, then all second ones and so on, compressed."""
    return zstandard.compress(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def frequent_slots(docs: DataFrame) -> np.ndarray:
    """Which slots hold byte sequences that are frequent in the whole corpus."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNT_SLOTS, np.int64)
        for parts in slices(batches, ANCHOR - 1):
            whole = b"".join(content for *_, content in parts)
            if len(whole) >= ANCHOR:
                found += np.bincount(count_slot(anchor_hash(np.frombuffer(whole, np.uint8))), minlength=COUNT_SLOTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_BLOCKS), pa.int32()),
             pa.array([pack_counts(c) for c in found.reshape(COUNT_BLOCKS, -1)], pa.binary())], names=["block", "counts"])

    def add_up(block: pa.Table) -> pa.Table:
        total = np.zeros(COUNT_SLOTS // COUNT_BLOCKS, np.int64)
        for packed in block["counts"]:
            total += unpack_counts(packed.as_py())
        return pa.table({"block": block["block"][:1], "counts": pa.array([pack_counts(total)], pa.binary())})

    schema = "block int, counts binary"
    counted = docs.mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema).toArrow()  # a row a block
    n = np.zeros((COUNT_BLOCKS, COUNT_SLOTS // COUNT_BLOCKS), np.int64)
    for block, packed in zip(counted["block"].to_pylist(), counted["counts"].to_pylist()):
        n[block] = unpack_counts(packed)
    return n.ravel() > max(FREQUENT, FREQUENT_TIMES * n.sum() / COUNT_SLOTS)


def segments(content: np.ndarray, ends: np.ndarray, length: int,
             frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and anchor of each run of ``length``-byte strings that share their anchor."""
    hashes = anchor_hash(content)
    last = frequent[count_slot(hashes)].astype(np.uint64) << np.uint64(63)  # behind all that are not frequent
    keys = (hashes >> np.uint64(25) << np.uint64(24)) | last | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    anchors = (keys & np.uint64((1 << 24) - 1)).astype(np.int64)
    valid = np.ones(len(anchors), bool)
    for end in ends.tolist():
        valid[max(0, end - length + 1):end] = False
    begins = valid & np.r_[True, (anchors[1:] != anchors[:-1]) | ~valid[:-1]]
    stops = valid & np.r_[(anchors[1:] != anchors[:-1]) | ~valid[1:], True]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + length, anchors[starts]


def slices(batches: Iterable[pa.RecordBatch], overlap: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Parts of texts (id, offset, bytes) in the order of ids, about ``SLICE_BYTES`` at a time.

    A longer text comes in parts that overlap, so that every string lies whole in one part.
    """
    for ids, texts in text_slices(batches, 2000):
        part, held = [], 0
        for doc_id, text in sorted(zip(ids, texts)):
            content = text.encode()
            for offset in range(0, max(1, len(content) - overlap), SLICE_BYTES):
                part.append((doc_id, offset, content[offset:offset + SLICE_BYTES + overlap]))
                held += len(part[-1][2])
                if held >= SLICE_BYTES:
                    yield part
                    part, held = [], 0
        if part:
            yield part


def pack_numbers(numbers: np.ndarray, kind: str) -> bytes:
    """Differences from number to number, compressed."""
    return zstandard.compress(np.diff(numbers, prepend=0).astype(kind).tobytes())


def unpack_numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    parts = [np.cumsum(np.frombuffer(zstandard.decompress(x), kind), dtype=np.int64) for x in column.to_pylist()]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def deal_out(docs: DataFrame, shards: int, length: int, frequent: Broadcast) -> DataFrame:
    """Segments of all texts by shard.

    A segment that a smaller id has within the same task is known to be repeated: its place
    goes on without its bytes.  So a passage in very many documents reaches its shard once
    for each task, not once for each document.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner: dict[bytes, int] = {}
        for number, parts in enumerate(slices(batches, length - 1)):
            whole = b"".join(content for *_, content in parts)
            if len(whole) < length:
                continue
            sizes = np.array([len(content) for *_, content in parts])
            ends = np.cumsum(sizes)
            content = np.frombuffer(whole, np.uint8)
            starts, stops, anchors = segments(content, ends, length, frequent.value)
            part = np.searchsorted(ends, starts, side="right")
            ids = np.array([doc_id for doc_id, *_ in parts])[part]
            places = starts + np.array([offset for _, offset, _ in parts])[part] - (ends - sizes)[part]
            if len(owner) > 250_000:
                owner.clear()
            texts = [whole[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
            repeated = np.zeros(len(texts), bool)
            for i, (text, doc_id) in enumerate(zip(texts, ids.tolist())):
                first = owner.setdefault(text, doc_id)
                if first < doc_id:
                    repeated[i] = True
                elif first > doc_id:
                    owner[text] = doc_id
            lengths = stops - starts
            shard = (anchor_hash(content, anchors) % np.uint64(shards)).astype(np.int64)
            shard[repeated] = shards + number % shards
            order = np.argsort(shard, kind="stable")
            bounds = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0, True]) if len(order) else [0]
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                own = order[a:b]
                known = shard[own[0]] >= shards
                rows.append((int(shard[own[0]] % shards), pack_numbers(ids[own], "<i8"), pack_numbers(places[own], "<i4"),
                             pack_numbers(lengths[own], "<i2"), pack_numbers((anchors - starts)[own], "<i2"),
                             b"" if known else zstandard.compress(b"".join(texts[i] for i in own.tolist()))))
            names = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
            kinds = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], names=names)

    return docs.mapInArrow(deal, SEGMENT_SCHEMA)


def equal_strings(content: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the positions that puts equal ``length``-byte strings together, and where each kind begins."""
    words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    steps = [*range(0, length - 8, 8), length - 8]
    mixed = np.zeros(len(at), np.uint64)
    for step in steps:
        mixed = (mixed ^ words[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    for attempt in range(2):
        differs = np.zeros(max(0, len(at) - 1), bool)
        for step in steps:
            column = words[at[order] + step]
            differs |= column[1:] != column[:-1]
        same_hash = mixed[order][1:] == mixed[order][:-1]
        if attempt or not (differs & same_hash).any():
            break
        order = np.lexsort([words[at + step] for step in steps])  # two strings share a hash: sort by the bytes
    return order, np.flatnonzero(np.r_[True, differs])


def repeated_ranges(shard: pa.Table, length: int) -> pa.Table:
    """Byte ranges of the shard's segments that a document with a smaller id also has."""
    known = pa.compute.equal(pa.compute.binary_length(shard["content"]), 0)
    local, rest = shard.filter(known), shard.filter(pa.compute.invert(known))
    found = [(unpack_numbers(local["ids"], "<i8"), start := unpack_numbers(local["starts"], "<i4"),
              start + unpack_numbers(local["lengths"], "<i2"))]
    if rest.num_rows:
        content = np.frombuffer(b"".join(map(zstandard.decompress, rest["content"].to_pylist())) + bytes(8), np.uint8)
        ids, places = unpack_numbers(rest["ids"], "<i8"), unpack_numbers(rest["starts"], "<i4")
        lengths = unpack_numbers(rest["lengths"], "<i2")
        begins = np.cumsum(lengths) - lengths
        key = anchor_hash(content, begins + unpack_numbers(rest["anchors"], "<i2"))
        order = np.argsort(key)
        group = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
        shared = np.minimum.reduceat(ids[order], group) < np.maximum.reduceat(ids[order], group)
        strings = lengths - length + 1
        held = np.cumsum(np.add.reduceat(strings[order], group) * shared) // STRINGS_AT_ONCE
        batch_of = np.repeat(np.where(shared, held, -1), np.diff(np.r_[group, len(order)]))
        for batch in range(int(held[-1]) + 1):
            kept = np.sort(order[batch_of == batch])
            if not len(kept):
                continue
            owner = np.repeat(kept, strings[kept])
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(strings[kept]) - strings[kept], strings[kept])
            ordered, kinds = equal_strings(content, begins[owner] + inside, length)
            smallest = np.minimum.reduceat(ids[owner][ordered], kinds)
            repeated = np.zeros(len(owner), bool)
            repeated[ordered] = ids[owner][ordered] > np.repeat(smallest, np.diff(np.r_[kinds, len(ordered)]))
            joined = (owner[1:] == owner[:-1]) & repeated[1:] & repeated[:-1]
            first = np.flatnonzero(repeated & ~np.r_[False, joined])
            last = np.flatnonzero(repeated & ~np.r_[joined, False])
            place = places[owner] + inside
            found.append((ids[owner][first], place[first], place[last] + length))
    return pa.table({name: np.concatenate(c) for name, c in zip(("doc_id", "start", "stop"), zip(*found))})


def compressed(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed bytes of its text, which are fewer to shuffle."""
    def shrink(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([zstandard.compress(t.encode()) for t in texts], pa.binary())],
                names=["doc_id", "content"])

    return docs.mapInArrow(shrink, "doc_id long, content binary")


def without_repeats(content: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of separate runs that the ranges cover."""
    kept, at, runs = [], -1, 0
    for start, stop in sorted(zip(starts, stops)):
        if start > at:
            kept.append(content[max(at, 0):start])
            runs += 1
        at = max(at, stop)
    return b"".join((*kept, content[max(at, 0):])), runs


def remove_repeats(docs: DataFrame, length: int = 50, shard_bytes: int = 10_000_000,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with what is left of its text: doc_id, n_bytes, n_spans and kept (binary).

    Every byte goes that lies in a string of ``length`` bytes (24 to 200) which also starts in
    a document with a smaller id; strings are judged on the texts as given.  A null text
    counts as empty, shorter texts stay whole, and rows of one id never repeat each other.
    What is left may begin or end inside a character.  Other columns are ignored, and an
    empty table gives no rows.  ``shard_bytes`` is the amount of text whose strings are
    compared in one task at a time.
    """
    if not 24 <= length <= 200:
        raise ValueError("length must be from 24 to 200")
    docs = id_and_text(docs, id_column, text_column)
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs))
    ranges = (deal_out(docs, 1 + total // shard_bytes, length, frequent).groupBy("shard")
              .applyInArrow(lambda shard: repeated_ranges(shard, length), RANGE_SCHEMA))
    by_text = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                ids, contents, starts, stops = (c.to_pylist() for c in batch.slice(first, 1000).columns)
                contents = [zstandard.decompress(c) for c in contents]
                left = [without_repeats(c, a or [], b or []) for c, a, b in zip(contents, starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(c) for c in contents], pa.int64()),
                     pa.array([runs for _, runs in left], pa.int64()), pa.array([kept for kept, _ in left], pa.binary())],
                    names=["doc_id", "n_bytes", "n_spans", "kept"])

    return (compressed(docs).join(by_text, "doc_id", "left").select("doc_id", "content", "starts", "stops")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    left = remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
