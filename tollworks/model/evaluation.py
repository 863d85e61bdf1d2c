"""Evaluation of scored tables: confusion cells, reports, threshold sweeps, ROC and PR
curves, calibration and a leaderboard.

Every function takes rows of ``(label, score)`` (plus optional group columns such as
``model``), so it works for any model and can be checked without one.  Curves are built
from one row per distinct score: counts of positives and negatives per score, then
cumulative counts from the top.  The cumulative scan runs per score bucket in parallel and
carries bucket totals through a table with one row per bucket, so no window ever spans
the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLDS = [round(0.10 + 0.05 * i, 2) for i in range(18)]
SCORE_BUCKETS = 1024


def _keys(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) if group_cols else ["_all"]


def _with_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.withColumn("_all", F.lit(0))


def confusion(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
              group_cols: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN, TN at each threshold, positive when score is strictly above it.

    One pass: a conditional count per (threshold, cell), then unpivoted."""
    df = _with_key(scored, group_cols)
    pos, pred = F.col("label") == 1.0, lambda t: F.col("score") > F.lit(t)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(pred(t) & pos).alias(f"tp{i}"), F.count_if(pred(t) & ~pos).alias(f"fp{i}"),
                 F.count_if(~pred(t) & pos).alias(f"fn{i}"), F.count_if(~pred(t) & ~pos).alias(f"tn{i}")]
    wide = df.groupBy(*_keys(group_cols)).agg(*aggs)
    entries = [F.struct(F.lit(float(t)).alias("threshold"), *[F.col(f"{c}{i}").cast("long").alias(c)
                                                              for c in ("tp", "fp", "fn", "tn")])
               for i, t in enumerate(thresholds)]
    out = wide.select(*_keys(group_cols), F.explode(F.array(*entries)).alias("_e")).select(
        *_keys(group_cols), "_e.*")
    return out if group_cols else out.drop("_all")


def _rates(df: DataFrame) -> DataFrame:
    p = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = df.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn("f1", F.try_divide(2.0 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def score_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score): positives and negatives with that score, and
    cumulative counts of scores at or above it (``pos_ge``, ``neg_ge``)."""
    df = _with_key(scored, group_cols)
    keys = _keys(group_cols)
    per = df.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                                         F.count_if(F.col("label") != 1.0).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col("score") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS)).cast("int")
    per = per.withColumn("_b", bucket)
    within = Window.partitionBy(*keys, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("_pw", F.sum("pos").over(within)).withColumn("_nw", F.sum("neg").over(within))
    totals = per.groupBy(*keys, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_pa"),
                           F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_na"))
    out = per.join(totals, on=[*keys, "_b"], how="inner")
    return out.select(*keys, "score", "pos", "neg", (F.col("_pa") + F.col("_pw")).alias("pos_ge"),
                      (F.col("_na") + F.col("_nw")).alias("neg_ge"))


def _class_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))


def auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Probability that a random positive scores above a random negative (ties count
    one half); NULL when a class is empty.  One row per group."""
    keys = _keys(group_cols)
    counts = score_counts(scored, group_cols)
    area = counts.groupBy(*keys).agg(
        F.sum(F.col("neg") * ((F.col("pos_ge") - F.col("pos")) + 0.5 * F.col("pos"))).alias("_a"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    out = area.select(*keys, F.try_divide(F.col("_a"), (F.col("_P") * F.col("_N")).cast("double")).alias("auc"))
    return out if group_cols else out.drop("_all")


def report(scored: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and ROC AUC at one threshold."""
    conf = _rates(confusion(scored, [threshold], group_cols))
    a = auc(scored, group_cols)
    if group_cols:
        return conf.join(a, on=list(group_cols), how="left").select(
            *group_cols, "threshold", "precision", "recall", "f1", "auc")
    return conf.withColumn("_all", F.lit(0)).join(a.withColumn("_all", F.lit(0)), on="_all").select(
        "threshold", "precision", "recall", "f1", "auc")


def sweep(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS, group_cols: Sequence[str] = ()) -> DataFrame:
    """Report per threshold; ``best`` marks the lowest threshold with the greatest F1."""
    rated = _rates(confusion(scored, thresholds, group_cols))
    keys = list(group_cols)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    rated = rated.withColumn("_top", F.max("f1").over(w))
    rated = rated.withColumn("_first", F.min(F.when(F.col("f1") == F.col("_top"), F.col("threshold"))).over(w))
    best = F.coalesce((F.col("threshold") == F.col("_first")) & F.col("f1").isNotNull(), F.lit(False))
    return rated.select(*keys, "threshold", "precision", "recall", "f1", best.alias("best"))


def roc(scored: DataFrame) -> DataFrame:
    """True and false positive rates at every distinct score plus +infinity, and the AUC
    (trapezoids over all points, equal to the rank definition)."""
    counts = score_counts(scored).withColumn("_all", F.lit(0))
    tot = _class_totals(counts, ["_all"])
    a = auc(scored).withColumn("_all", F.lit(0))
    pts = counts.join(F.broadcast(tot), on="_all").join(F.broadcast(a), on="_all")  # one row each
    curve = pts.select(F.col("score").alias("threshold"),
                       F.try_divide(F.col("pos_ge").cast("double"), F.col("_P").cast("double")).alias("tpr"),
                       F.try_divide(F.col("neg_ge").cast("double"), F.col("_N").cast("double")).alias("fpr"), "auc")
    origin = a.select(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"), "auc")
    return curve.unionByName(origin)


def pr(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score (recall NULL without positives)."""
    counts = score_counts(scored).withColumn("_all", F.lit(0))
    tot = _class_totals(counts, ["_all"])
    pts = counts.join(F.broadcast(tot), on="_all")  # one row
    return pts.select(F.col("score").alias("threshold"),
                      (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).cast("double").alias("precision"),
                      F.try_divide(F.col("pos_ge").cast("double"), F.col("_P").cast("double")).alias("recall"))


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and observed positive rate per equal-width bin over [0, 1]."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                              F.avg("score").alias("mean_score"),
                                              F.avg("label").alias("positive_rate"))


def leaderboard(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Each model at its best threshold with its AUC, ordered by F1 (ties by name)."""
    best = sweep(scored, thresholds, ["model"]).filter(F.col("best")).drop("best")
    out = best.join(auc(scored, ["model"]), on="model", how="left")
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("f1").desc_nulls_last(), F.col("model")))
    return out.withColumn("position", pos.cast("int")).select(
        "model", "threshold", "precision", "recall", "f1", "auc", "position")


# ---------------------------------------------------------------------------------------
# Labels and stand-in scores
# ---------------------------------------------------------------------------------------

LATE_DAYS = 15


def default_labels_of(features: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Customers who borrowed and repaid: label 1.0 when the mean payback exceeds ``days``."""
    kept = features.filter((F.col("loans") > 0) & F.col("mean_payback_days").isNotNull())
    return kept.select("customer_id", (F.col("mean_payback_days") > days).cast("double").alias("label"),
                       (F.col("days_owing") > days).alias("owing_over"), "mean_payback_days")


def loans_score() -> Column:
    return F.coalesce(F.round(F.col("loans") / (F.col("loans") + 10.0), 4), F.lit(0.0))


def balance_score() -> Column:
    return F.coalesce(F.round(1.0 / (1.0 + F.exp(F.col("mean_balance") / 1000.0)), 4), F.lit(0.5))


def stand_in_scores(labels: DataFrame, features: DataFrame, models=("loans",)) -> DataFrame:
    """Rule scores for the labelled customers, to evaluate the metrics themselves."""
    base = labels.select("customer_id", "label").join(
        features.select("customer_id", "loans", "mean_balance"), on="customer_id", how="inner")
    rules = {"loans": loans_score(), "balance": balance_score()}
    parts = [base.select(F.lit(m).alias("model"), "customer_id", "label", rules[m].alias("score")) for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
