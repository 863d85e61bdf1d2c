"""The general operators against brute-force Python versions on small built inputs,
including ties, NULLs and one key holding most of the rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tollworks.operators.asof import nearest_marker
from tollworks.operators.joins import bounded_broadcast, estimated_row_bytes, latest_per_key
from tollworks.operators.ranking import top_n_per_group
from tollworks.operators.sequence import exact_quantiles, global_sequence


def _events(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)  # key 1 holds most rows
        rows.append((key, i * 3 + rnd.randint(0, 2), rnd.random() < 0.25, rnd.randint(0, 50)))
    return rows


@pytest.mark.parametrize("direction", ["next", "previous"])
@pytest.mark.parametrize("width", [4, 64, 1 << 20])
def test_nearest_marker_matches_brute_force(spark, direction, width):
    rows = _events()
    df = spark.createDataFrame(rows, "k long, seq long, is_m boolean, v int")
    got = {(r.k, r.seq): (r.m_seq, r.m_v) for r in nearest_marker(
        df, ["k"], "seq", F.col("is_m"), ["v"], direction=direction, bucket_width=width).collect()}
    expected = {}
    for k, seq, _, _ in rows:
        marks = [(s, v) for kk, s, m, v in rows if kk == k and m and (s > seq if direction == "next" else s < seq)]
        best = (min(marks) if direction == "next" else max(marks)) if marks else (None, None)
        expected[(k, seq)] = best
    assert got == expected


def test_global_sequence_numbers_whole_table_in_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20), rnd.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, score int, grp string").repartition(7)
    got = global_sequence(df, [F.col("score").desc(), F.col("id").asc()], name="n")
    numbered = sorted((r.n, r.id) for r in got.collect())
    expected = [i for i, _, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [n for n, _ in numbered] == list(range(1, 301))
    assert [i for _, i in numbered] == expected


def _quantile(values, p, trim=0.0):
    v = sorted(values)
    t = math.floor(len(v) * trim)
    v = v[t:len(v) - t] if t else v
    if not v:
        return None
    h = (len(v) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("trim", [0.0, 0.2])
def test_exact_quantiles_match_sorted_lists(spark, trim):
    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", "z", None]), rnd.choice([None, float(rnd.randint(0, 30))])) for _ in range(250)]
    rows += [("solo", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.prob): (r.kept, r.quantile) for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"],
                                                                        trim=trim).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        values = [v for gg, v in rows if gg == g and v is not None]
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            q = _quantile(values, p, trim)
            if q is None:
                assert (g, p) not in got
            else:
                assert got[(g, p)][1] == pytest.approx(q)


def test_quantiles_where_one_value_fills_most_rows(spark):
    values = [0.0] * 5000 + [float(i) for i in range(1, 1200)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    got = {r.prob: (r.kept, r.quantile) for r in exact_quantiles(df, "v", [0.5, 0.81, 0.9, 1.0], trim=0.01).collect()}
    assert got == {p: (len(values) - 2 * 61, pytest.approx(_quantile(values, p, 0.01))) for p in (0.5, 0.81, 0.9, 1.0)}
    assert exact_quantiles(df.limit(0), "v", [0.5]).collect() == []


def test_top_n_per_group_respects_each_quota(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["big", "big", "big", "mid", "small"]), i, rnd.randint(0, 9)) for i in range(500)]
    quotas = {"big": 7, "mid": 3, "small": 50}
    df = spark.createDataFrame([(s, i, sc, quotas[s]) for s, i, sc in rows], "seg string, id long, score int, q int")
    got = top_n_per_group(df, ["seg"], [F.col("score").desc(), F.col("id").desc()], limit_col="q", max_limit=50)
    picked = {(r.seg, r.rank): r.id for r in got.collect()}
    expected = {}
    for seg, q in quotas.items():
        ordered = sorted((r for r in rows if r[0] == seg), key=lambda r: (-r[2], -r[1]))[:q]
        expected.update({(seg, k + 1): r[1] for k, r in enumerate(ordered)})
    assert picked == expected


def test_latest_per_key_takes_whole_row_of_greatest_order(spark):
    rows = [(1, 10, "a"), (1, 30, "b"), (1, 30, "c"), (2, 5, None), (None, 7, "n"), (None, 9, "m")]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert got == {1: (30, "c"), 2: (5, None), None: (9, "m")}


def test_bounded_broadcast_hints_only_within_bounds(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], "id long, name string")
    width = estimated_row_bytes(df.schema)
    assert bounded_broadcast(df) is not df
    assert bounded_broadcast(df, max_rows=9) is df
    assert bounded_broadcast(df, max_bytes=width * 9) is df
    assert bounded_broadcast(df, max_bytes=width * 10) is not df
