"""The default model: SQL checks of labels, preparation and metrics; laws of training,
round trips and explanations."""

from __future__ import annotations

import itertools
import math
import threading

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from tollworks.model import evaluation as ev
from tollworks.plans import default_model as dm
from tollworks.plans import reference_sql

SQL = reference_sql()

QUERIES = {
    "default_labels": dm.default_labels,
    "clean_categories": dm.clean_categories,
    "collapse_categories": dm.collapse_categories,
    "stratified_split": dm.stratified_split,
    "clip_and_impute": dm.clip_and_impute,
    "confusion_matrix": dm.confusion_matrix,
    "classification_report": dm.classification_report,
    "threshold_sweep": dm.threshold_sweep,
    "roc_curve": dm.roc_curve,
    "pr_curve": dm.pr_curve,
    "calibration_curve": dm.calibration_curve,
    "model_leaderboard": dm.model_leaderboard,
    "compare_to_median": dm.compare_to_median,
}


def test_metric_example(spark):
    scored = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.35), (1.0, 0.8)], "label double, score double")
    cells = ev.confusion(scored, [0.5]).collect()[0]
    assert (cells.tp, cells.fp, cells.fn, cells.tn) == (1, 0, 1, 2)
    assert ev.auc(scored).collect()[0].auc == pytest.approx(0.75)
    roc = {r.threshold: (r.tpr, r.fpr) for r in ev.roc(scored).collect()}
    assert roc[math.inf] == (0.0, 0.0) and roc[0.1] == (1.0, 1.0)


def test_split_is_disjoint_and_stratified(spark, sf001):
    split = dm.stratified_split(spark, sf001).collect()
    assert len({r.customer_id for r in split}) == len(split)
    for label in (0.0, 1.0):
        parts = [r.split for r in split if r.label == label]
        n = len(parts)
        assert parts.count("train") == math.floor(0.5 * n)
        assert parts.count("train") + parts.count("validation") == math.floor(0.75 * n)


def test_training_laws(spark, sf001):
    ctx = dm.model_context(spark, sf001)
    test_ids = {r.customer_id for r in ctx.part("test").select("customer_id").collect()}
    for family in ("tree", "logistic"):
        model, result = dm.fitted_model(ctx, family, n=2, folds=2)
        assert len(result.rows) == 2 and sorted(r[5] for r in result.rows) == [1, 2]
        assert all(0.0 <= r[2] <= 1.0 for r in result.rows if r[2] is not None)
        scores = dm.scored_part(model, ctx, "test").collect()
        assert {r.customer_id for r in scores} == test_ids
        assert all(0.0 <= r.score <= 1.0 for r in scores)


def test_roundtrip_equal_scores(spark, sf001):
    rows = dm.model_roundtrip(spark, sf001).collect()
    assert rows and all(r.score_before == r.score_after for r in rows)


def test_roundtrip_fits_families_side_by_side(spark, sf0001, monkeypatch):
    together = threading.Barrier(4)
    fitted = {}

    def fit(ctx, family, *_):
        if family not in fitted:
            together.wait(60)  # fails unless all four are being fitted
            fitted[family] = (dm.baseline_tree(ctx), dm.train.SearchResult(family, [(1, "", 0.5, 0.0, 0.5, 1)], {}))
        return fitted[family]

    monkeypatch.setattr(dm, "fitted_model", fit)
    rows = dm.model_roundtrip(spark, sf0001).collect()
    assert {r.model for r in rows} == set(dm.train.FAMILIES) == set(fitted)


def _exact_shapley(f, x, backgrounds):
    d = len(x)
    out = [0.0] * d
    perms = list(itertools.permutations(range(d)))
    for perm in perms:
        for b in backgrounds:
            cur = list(b)
            prev = f(cur)
            for j in perm:
                cur[j] = x[j]
                now = f(cur)
                out[j] += now - prev
                prev = now
    return [v / (len(perms) * len(backgrounds)) for v in out]


def test_shapley_laws_on_small_model(spark):
    from tollworks.model import explain, prep
    # Made-up rows for the test: a planted signal on two of three numeric inputs.
    rows = [(i, float(i % 7), float((i * 3) % 5), float(i % 2), 1.0 if (i % 7) + (i * 3) % 5 > 5 else 0.0)
            for i in range(1, 121)]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double, label double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"),
                             LogisticRegression(maxIter=50)]).fit(df)
    old = dict(explain.FEATURE_SOURCES), list(explain.NUMERIC_RAW)
    try:
        explain.FEATURE_SOURCES.clear()
        explain.FEATURE_SOURCES.update({"a": "a", "b": "b", "c": "c"})
        explain.NUMERIC_RAW[:] = ["a", "b", "c"]
        bg = df.filter("customer_id <= 6").select("a", "b", "c").collect()
        explained = df.filter("customer_id IN (10, 11, 12)")
        got = explain.shapley(model, explained, bg, permutations=20, seed=3).collect()
    finally:
        explain.FEATURE_SOURCES.clear()
        explain.FEATURE_SOURCES.update(old[0])
        explain.NUMERIC_RAW[:] = old[1]
        assert prep.FEATURE_SOURCES == explain.FEATURE_SOURCES
    coef, icpt = model.stages[-1].coefficients.toArray(), model.stages[-1].intercept

    def f(v):
        return 1.0 / (1.0 + math.exp(-(sum(c * x for c, x in zip(coef, v)) + icpt)))

    base = sum(f([r.a, r.b, r.c]) for r in bg) / len(bg)
    by_customer = {}
    for r in got:
        by_customer.setdefault(r.customer_id, {})[r.feature] = r.contribution
        assert r.base == pytest.approx(base, abs=1e-9)
    for cid, contribs in by_customer.items():
        x = [float(cid % 7), float((cid * 3) % 5), float(cid % 2)]
        assert base + sum(contribs.values()) == pytest.approx(f(x), abs=1e-6)
        exact = _exact_shapley(f, x, [[r.a, r.b, r.c] for r in bg])
        for j, name in enumerate("abc"):
            assert contribs[name] == pytest.approx(exact[j], abs=0.02)
