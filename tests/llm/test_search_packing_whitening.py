"""Word search, whole-document packing and whitening against plain computations on small tables.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tollworks.llm import bin_packing, lexical_search, packing, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score int, n long, terms string"  # the last three clash with inner names


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(n))


TEXTS = [None, "", "?!", "Été W1", "été w1", "w1-W2_w3", *(sentence(i, 5 + i * 3) for i in range(60)),
         sentence(7, 26), sentence(7, 26), sentence(99, 200_000), "w\x85x w　y"]
ITEMS = [(1, sentence(7, 26)), (2, "été W1 w1"), (3, None), (4, "unseen"), (5, sentence(50, 80)), (5, sentence(50, 80)),
         (6, "w1 w2"), (6, "w3"), (None, "w4 w5")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(TEXTS)] + [(8, TEXTS[8], 1, 2, "x"), (None, TEXTS[9], 1, 2, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def expected_hits(rows, k: int) -> set:
    held = [(i, Counter(WORD.findall((t or "").translate(FOLD)))) for i, t in rows]
    lengths = [c.total() for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    holders = Counter(w for _, c in held for w in c)
    queries = defaultdict(set)
    for item, text in ITEMS:
        queries[item].add(text or "")
    out = set()
    for item, texts in queries.items():
        hits = []
        for (doc_id, c), length in zip(held, lengths):
            m = 25 + 75 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for t in texts for w in WORD.findall(t.translate(FOLD)) if w in c)
            if score > 0:
                hits.append((-score, -1 if doc_id is None else doc_id, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(hits, key=lambda h: h[:2])[:k], 1)}
    return out


@pytest.mark.parametrize("query_bytes", [1 << 25, 100])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical_search.ranked_search(docs, items, k=4)
    assert {tuple(r) for r in found.collect()} == expected_hits([(r.doc_id, r.text) for r in docs.collect()], 4)


def test_search_in_many_small_blocks_stops_adding_accumulators():
    draw = np.random.default_rng(1)
    n, terms = 400, 12
    table = np.where(draw.random((n, terms)) < np.linspace(0.05, 0.95, terms), draw.integers(1, 4, (n, terms)), 0)
    places, held = np.nonzero(table)
    weights = np.linspace(4000, 50, terms).astype(np.int64)
    stats = lexical_search.Statistics(n, int(table.sum()), weights)
    lengths = table.sum(axis=1)
    block = lexical_search.Block(pa.array(range(n), pa.int64()), lengths, places, held, table[places, held], stats)
    m = 25 + 75 * lengths * n // int(table.sum())
    scores = (weights * (1_000_000_000 * table // (1000 * table + 8 * m[:, None]))).sum(axis=1)
    best = sorted((-int(s), i) for i, s in enumerate(scores))[:5]
    found, values = block.best(lexical_search.Query(1, [(t, 1) for t in range(terms)]), 5)
    assert [(-int(s), int(i)) for i, s in zip(found, values)] == best


def test_searching_empty_tables(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("capacity, shard_pieces", [(2048, 16_384), (64, 20)])
def test_whole_documents_are_packed_once(docs, capacity, shard_pieces):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_VOCABULARY))
    pieces, sequences, expected = Counter(), defaultdict(list), Counter()
    for r in bin_packing.pack_whole(docs, capacity=capacity, shard_pieces=shard_pieces).collect():
        pieces[(r.doc_id, r.piece, r.start, r.length, r.ids_crc32)] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected[(row.doc_id, piece, at, len(part), zlib.crc32(part.tobytes()))] += 1
    assert pieces == expected
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= capacity


def test_packing_an_empty_table(docs):
    assert bin_packing.pack_whole(docs.limit(0)).count() == 0


def test_breeding_needs_fewer_sequences_than_best_fit():
    draw = random.Random(4)
    lengths = []
    for _ in range(40):  # triples that fill a sequence exactly, which best fit alone does not find
        a = draw.randrange(380, 490)
        b = draw.randrange(250, (1000 - a) // 2 + 1)
        lengths += [a, b, 1000 - a - b]
    island = bin_packing.Island(lengths, 1000, "1")
    island.settle([], 10)
    first = len(island.population[0][1])
    island.evolve(1500)
    assert sorted(p for _, held in island.best for p in held) == list(range(len(lengths)))
    assert all(room == 1000 - sum(lengths[p] for p in held) >= 0 for room, held in island.best)
    assert 40 <= len(island.best) < first


@pytest.mark.parametrize("largest", [0.5, 1e6])
def test_whitening_equals_exact_covariances(spark, largest):
    draw = np.random.default_rng(2)
    values = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5)) * largest / 10).round(6)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    rows += [(0, rows[0][1], 1), (300, None, 1), (301, [None] * 5, 1), (302, [float("nan")] * 5, 1),
             (303, [float("inf")] * 5, 1), (304, [0.25], 1), (None, rows[5][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(3)
    used = [(i, [*v, *[0.0] * (5 - len(v))]) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in used], object)
    n, total = len(x), x.sum(axis=0)
    deviation = Counter((i, int(d)) for (i, _), d in zip(used, ((n * x - total) ** 2).sum(axis=1)))
    centred = (x - total / n).astype(float)
    eigenvalues = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    found = whitening.whiten(frame, components=3).collect()
    assert Counter((r.vec_id, int(r.deviation)) for r in found if r.component == 1) == deviation
    white = np.array([[r.whitened for r in found if r.component == c] for c in (1, 2, 3)])
    assert np.allclose(white @ white.T / n, np.eye(3), atol=1e-6)
    for r in found:
        assert r.n == n and r.identity_error < 1e-4
        assert math.isclose(r.explained, eigenvalues[r.component - 1] / eigenvalues.sum(), rel_tol=1e-4)


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [0.5, 1e300]), (2, [0.5, 1e300])], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).count() == 0 == whitening.whiten(frame.limit(0)).count()
