"""Explanation of model scores: interventional Shapley values and summaries of them.

For a customer x, a background row b and a permutation of the features, walk from b to x
replacing one feature at a time in permutation order; each step's change in probability is
that feature's contribution on this walk.  Averaging over seeded permutations (in
antithetic pairs) and over a background sample estimates the interventional Shapley
values.  Every walk telescopes to f(x) - f(b), so per customer the base value (mean
probability over the background) plus the contributions equals the score exactly.

Each step is one row scored by the fitted pipeline, so the work is rows x permutations x
background x (features + 1), fully distributed.  The background is a seeded sample of at
most ``background`` training rows; it is shipped to the tasks inside the plan as a literal
array, which is its proven size bound.  A step's probability is credited to the feature
that entered at that step and debited from the feature that enters next, so the
contributions come from one aggregation, without a window.

Trees and forests need no walks: their values are computed exactly from their leaves.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollworks.model.prep import FEATURE_SOURCES, NUMERIC_RAW, feature_names
from tollworks.model.train import score
from tollworks.model.tree_explain import tree_shapley
from tollworks.session import materialize

DEFAULT_BACKGROUND = 100
DEFAULT_PERMUTATIONS = 20
DEFAULT_SEED = 42


def background_rows(train_raw: DataFrame, size: int = DEFAULT_BACKGROUND, seed: int = DEFAULT_SEED) -> list:
    """A seeded sample of training rows (ordered by a keyed hash, first ``size``)."""
    keyed = train_raw.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:bg:"), F.col("customer_id").cast("string"))))
    cols = list(FEATURE_SOURCES.values())
    return keyed.orderBy("_h", "customer_id").limit(size).select(*cols).collect()


def _literal_rows(rows: list, cols: list[str]) -> Column:
    structs = []
    for i, r in enumerate(rows):
        fields = [F.lit(i).alias("_bg")]
        for c in cols:
            v = r[c]
            typ = "double" if c in NUMERIC_RAW else "string"
            fields.append(F.lit(v).cast(typ).alias(c))
        structs.append(F.struct(*fields))
    return F.array(*structs)


def _background_table(spark: SparkSession, rows: list, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 ", ".join(f"{c} {'double' if c in NUMERIC_RAW else 'string'}" for c in cols))


def base_value(model: PipelineModel, bg: DataFrame) -> float:
    row = score(model, bg).agg(F.avg("score")).first()
    return float(row[0])


def shapley(model: PipelineModel, explained_raw: DataFrame, bg_rows: list, permutations: int = DEFAULT_PERMUTATIONS,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per (customer_id, feature): feature value as text, contribution, base."""
    spark = explained_raw.sparkSession
    names = list(FEATURE_SOURCES)
    cols = [FEATURE_SOURCES[n] for n in names]
    d = len(names)
    n_bg = len(bg_rows)

    walks = (explained_raw.select("customer_id", *cols).withColumn("_b", F.explode(_literal_rows(bg_rows, cols)))
             .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1)))))
    # Rank of each feature in the walk's permutation: order by a keyed hash per (customer, background
    # row, pair of walks); odd walks reverse the order of their even partner (antithetic pairs).
    keys = [F.xxhash64(F.lit(seed), F.col("customer_id"), F.col("_b._bg"), F.floor(F.col("_k") / 2), F.lit(j))
            for j in range(d)]
    for j in range(d):
        rank = sum(((keys[i] < keys[j]) | ((keys[i] == keys[j]) & F.lit(i < j))).cast("int")
                   for i in range(d) if i != j)
        pos = F.when(F.col("_k") % 2 == 0, rank).otherwise(F.lit(d - 1) - rank)
        walks = walks.withColumn(f"_p{j}", pos)
    steps = walks.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(d))))
    mixed = steps.select(
        "customer_id", "_s", *[F.col(f"_p{j}") for j in range(d)],
        *[F.when(F.col(f"_p{j}") < F.col("_s"), F.col(c)).otherwise(F.col("_b." + c)).alias(c)
          for j, c in enumerate(cols)])
    scored = score(model, mixed).select("customer_id", "_s", *[f"_p{j}" for j in range(d)], "score")

    # Feature entering at step s is the one at position s - 1; the next one is at position s.
    def feature_at(position: Column) -> Column:
        expr = F.lit(None).cast("string")
        for j in range(d):
            expr = F.when(F.col(f"_p{j}") == position, F.lit(names[j])).otherwise(expr)
        return expr

    credits = F.array(
        F.struct(feature_at(F.col("_s") - 1).alias("feature"), F.col("score").alias("v")),
        F.struct(feature_at(F.col("_s")).alias("feature"), (-F.col("score")).alias("v")))
    parts = scored.select("customer_id", F.explode(credits).alias("_c")).filter(F.col("_c.feature").isNotNull())
    walks_per_customer = float(permutations * n_bg)
    contrib = parts.groupBy("customer_id", F.col("_c.feature").alias("feature")).agg(
        (F.sum("_c.v") / walks_per_customer).alias("contribution"))

    base = base_value(model, _background_table(spark, bg_rows, cols))
    values = explained_raw.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(c).cast("string").alias("value")) for n, c in zip(names, cols)
    ])).alias("_v")).select("customer_id", "_v.feature", "_v.value")
    # The result has one row per (customer, feature); stored, so that summaries reuse it.
    return materialize(contrib.join(values, on=["customer_id", "feature"], how="inner")
                       .select("customer_id", "feature", "value", "contribution", F.lit(base).alias("base")))


def exact_shapley(model: PipelineModel, explained_raw: DataFrame, bg_rows: list, model_dir: str) -> DataFrame:
    """The same rows as :func:`shapley`, without sampling, for a tree or forest behind its preparation.

    The fitted trees are saved to ``model_dir`` and read back as a table of nodes.
    """
    spark = explained_raw.sparkSession
    names, cols = list(FEATURE_SOURCES), list(FEATURE_SOURCES.values())
    *preparation, trees = model.stages
    prepare = PipelineModel(stages=preparation)
    trees.write().overwrite().save(model_dir)
    background = _background_table(spark, bg_rows, cols)
    values = F.array(*[F.col(c).cast("string") for c in cols]).alias("values")
    # The preparation replaces some raw columns by others of the same name, so values are kept aside first.
    prepared = prepare.transform(explained_raw.select("customer_id", *cols, values)).select(
        "customer_id", "values", "features")
    slots = feature_names(prepared)
    owner = [next(i for i, n in enumerate(names) if slot == n or slot.startswith(n + "_oh_")) for slot in slots]
    found = tree_shapley(prepared, prepare.transform(background), model_dir, owner, len(names))
    base = base_value(model, background)
    labels = F.array(*[F.lit(n) for n in names])
    return materialize(
        found.select("customer_id", F.explode(F.arrays_zip(labels.alias("feature"), "values", "contributions")).alias("_e"))
        .select("customer_id", F.col("_e.feature").alias("feature"), F.col("_e.values").alias("value"),
                F.col("_e.contributions").alias("contribution"), F.lit(base).alias("base")))


def importance(contribs: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by name).  The ranking window
    runs over one row per feature."""
    per = contribs.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("importance").desc(), F.col("feature")))
    return per.withColumn("position", pos.cast("int"))


def dependence(contribs: DataFrame, feature: str = "mean_balance", by: str = "vehicle_class", bins: int = 10) -> DataFrame:
    """Mean contribution of ``feature`` per equal-width bin of its value, split by the
    value of ``by`` (NULL kept as a group)."""
    mine = (contribs.filter(F.col("feature") == feature)
            .select("customer_id", F.col("value").cast("double").alias("x"), "contribution"))
    other = contribs.filter(F.col("feature") == by).select("customer_id", F.col("value").alias("by_value"))
    rows = mine.join(other, on="customer_id", how="left").filter(F.col("x").isNotNull())
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return rows.select(F.lit(0).alias("bin"), "by_value", F.lit(0).cast("long").alias("rows"),
                           F.col("x").alias("mean_value"), F.col("contribution").alias("mean_contribution")).limit(0)
    if hi == lo:
        b = F.lit(0)
    else:
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    return rows.groupBy(b.cast("int").alias("bin"), "by_value").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg("x").alias("mean_value"),
        F.avg("contribution").alias("mean_contribution"))
