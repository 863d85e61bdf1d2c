"""Default model: how likely is repayment to take over 15 days, and why?

Labels come from the credit feature table: customers who borrowed and repaid, label 1
when their mean payback exceeds 15 days.  Customers are split 50/25/25 by label; the
preparation is fitted on the training part; four model families are tuned by random
search with stratified cross-validation; held-out customers are scored, models are saved
and reloaded, every customer is scored for publication, and scores are explained with
interventional Shapley values.

``SEARCH`` says how many settings and folds the queries search by default.  Boosted trees are fitted one
by one, so their default search is short; pass ``n`` and ``folds`` for a thorough one.  Scoring can use
a saved model; all other queries fit their models anew on the tables they are given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.functions import as_date, ts_lit
from tollworks.model import evaluation as ev
from tollworks.model import explain, prep, store, train
from tollworks.operators.sequence import exact_quantiles
from tollworks.plans import credit
from tollworks.session import fresh_output_dir, materialize
from tollworks.sources.storage import export_csv, write_table
from tollworks.sources.tables import Tables

DEFAULT_AS_OF = credit.DEFAULT_AS_OF
SEED = 42
BACKTEST_TRAIN, BACKTEST_TEST = "2023-01-01", "2024-01-01"
#: Settings and folds by family.
SEARCH = {"logistic": (50, 10), "tree": (50, 10), "forest": (50, 2), "boosted": (3, 2)}
PUBLISHED_MODEL = "forest"
# Trees and forests are explained exactly; for other families the contributions are estimated.
EXPLAINED_MODEL = "tree"
MEDIAN_FEATURES = ["loans", "uses_highway", "uses_parking", "uses_membership", "mean_balance", "mean_top_up",
                   "mean_payback_days", "age", "days_owing"]
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@dataclass
class ModelContext:
    features: DataFrame
    labels: DataFrame
    split: DataFrame
    frame: DataFrame
    states: list[str]
    plans: list[str]
    preps: dict[bool, PipelineModel] = field(default_factory=dict)
    prepared: dict[bool, DataFrame] = field(default_factory=dict)
    models: dict[tuple, tuple[PipelineModel, train.SearchResult | None]] = field(default_factory=dict)

    def part(self, name: str) -> DataFrame:
        return self.frame.filter(F.col("split") == name)

    def preparation(self, linear: bool) -> PipelineModel:
        if linear not in self.preps:
            self.preps[linear] = prep.fit_preparation(self.part("train"), self.states, self.plans, linear)
        return self.preps[linear]

    def prepared_train(self, linear: bool) -> DataFrame:
        if linear not in self.prepared:
            prepared = self.preparation(linear).transform(self.part("train")).select(
                "customer_id", "label", "features")
            self.prepared[linear] = train.arranged(materialize(prepared), "logistic" if linear else "tree")
        return self.prepared[linear]


def model_context(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, seed: int = SEED) -> ModelContext:
    """Features, labels, split and model frame of one input folder, stored for one run of a query."""
    features = materialize(credit.build_features(Tables(spark, root), as_of))
    labels = ev.default_labels_of(features)
    split = prep.stratified_split_of(labels, seed)
    frame = materialize(prep.model_frame(labels, features, split))
    states, plans = prep.leading_categories(frame.filter(F.col("split") == "train"))
    return ModelContext(features, labels, split, frame, states, plans)


def fitted_model(ctx: ModelContext, family: str, n: int | None = None, folds: int | None = None,
                 seed: int = SEED, preset: str = train.DEFAULT_PRESET) -> tuple[PipelineModel, train.SearchResult]:
    """Random search then refit on the training part; memoised per context."""
    n, folds = n or SEARCH[family][0], folds or SEARCH[family][1]
    key = (family, n, folds, seed, preset)
    if key not in ctx.models:
        linear = family == "logistic"
        data = ctx.prepared_train(linear)
        result = train.random_search(data, family, n, folds, seed, preset)
        model = train.refit(data, ctx.preparation(linear), family, result.best, seed)
        ctx.models[key] = (model, result)
    return ctx.models[key]


def fit_families(ctx: ModelContext, n: int | None = None, folds: int | None = None) -> None:
    """Fit all families side by side; :func:`fitted_model` then has them at hand."""
    ctx.prepared_train(False), ctx.prepared_train(True)
    with ThreadPoolExecutor(max_workers=len(train.FAMILIES)) as pool:
        list(pool.map(lambda family: fitted_model(ctx, family, n, folds), train.FAMILIES))


def baseline_tree(ctx: ModelContext, seed: int = SEED) -> PipelineModel:
    key = ("baseline_tree", seed)
    if key not in ctx.models:
        model = train.refit(ctx.prepared_train(False), ctx.preparation(False), "tree", {"maxDepth": 20}, seed)
        ctx.models[key] = (model, None)
    return ctx.models[key][0]


def scored_part(model: PipelineModel, ctx: ModelContext, part: str) -> DataFrame:
    return train.score(model, ctx.part(part)).select("customer_id", "label", "score")


# ---------------------------------------------------------------------------------------
# Labels and preparation
# ---------------------------------------------------------------------------------------

def default_labels(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers who repaid, labelled 1 when their mean payback exceeds 15 days."""
    return ev.default_labels_of(credit.build_features(Tables(spark, root)))


def _labelled_features(spark: SparkSession, root: str) -> DataFrame:
    # The features (one row per customer) are stored once: the labels, the leading
    # category counts and the result then read them instead of rebuilding them from the
    # ledger each time.
    features = materialize(credit.build_features(Tables(spark, root)))
    return ev.default_labels_of(features).select("customer_id").join(features, on="customer_id", how="inner")


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """Normalised vehicle class, sex, marital status and debt state of labelled customers."""
    return prep.clean_categories_of(_labelled_features(spark, root))


def categories_keep_missing(spark: SparkSession, root: str) -> DataFrame:
    """The same columns with missing values as a level of their own."""
    return prep.clean_categories_of(_labelled_features(spark, root), keep_missing=True)


def collapse_categories(spark: SparkSession, root: str) -> DataFrame:
    """Six leading states and three leading plans kept; the rest become 'other'."""
    return prep.collapse_categories_of(_labelled_features(spark, root))


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """50/25/25 split of labelled customers within each label."""
    return prep.stratified_split_of(default_labels(spark, root), seed)


def clip_and_impute(spark: SparkSession, root: str) -> DataFrame:
    """Age clipped to 18..76 and age and mean top-up filled with training medians."""
    ctx = model_context(spark, root)
    medians = prep.training_medians(ctx.part("train").select(F.col("age_raw").alias("age"),
                                                             F.col("mean_top_up_raw").alias("mean_top_up")))
    stage = prep.imputer_stage(medians)
    return stage.transform(ctx.frame).select("customer_id", "age", "mean_top_up")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Slots of the fitted preparation's feature vector: position, name and input kind."""
    ctx = model_context(spark, root)
    prepared = ctx.preparation(False).transform(ctx.part("train").limit(1))
    names = prep.feature_names(prepared)

    def kind(name: str) -> str:
        if name in prep.RAW_NUMERIC:
            return "raw"
        if name in prep.IMPUTED:
            return "imputed"
        return "one_hot"

    rows = [(i, n, kind(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, feature string, kind string")


# ---------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------

def train_tree(spark: SparkSession, root: str) -> DataFrame:
    """Depth-20 tree fitted on the training part, scored on validation customers."""
    ctx = model_context(spark, root)
    return scored_part(baseline_tree(ctx), ctx, "validation")


def _test_scores(spark: SparkSession, root: str, family: str, **kw) -> DataFrame:
    ctx = model_context(spark, root)
    model, _ = fitted_model(ctx, family, **kw)
    return scored_part(model, ctx, "test")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest chosen by random search, scored on test customers."""
    return _test_scores(spark, root, "forest")


def train_boosted(spark: SparkSession, root: str, preset: str = train.DEFAULT_PRESET) -> DataFrame:
    """Gradient-boosted trees from one preset grid, scored on test customers."""
    return _test_scores(spark, root, "boosted", preset=preset)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression on standardised inputs, scored on test customers."""
    return _test_scores(spark, root, "logistic")


def random_search(spark: SparkSession, root: str, family: str = "logistic", n: int | None = None,
                  folds: int | None = None) -> DataFrame:
    """Cross-validated AUC of each sampled setting, ranked."""
    ctx = model_context(spark, root)
    _, result = fitted_model(ctx, family, n, folds)
    return train.search_frame(spark, result)


def run_training(spark: SparkSession, root: str, out_dir: str, n: int | None = None,
                 folds: int | None = None) -> DataFrame:
    """Tune the four families, save models, search results, test set and leaderboard."""
    ctx = model_context(spark, root)
    fit_families(ctx, n, folds)
    parts = []
    for family in train.FAMILIES:
        model, result = fitted_model(ctx, family, n, folds)
        model.write().overwrite().save(f"{out_dir}/models/{family}")
        write_table(train.search_frame(spark, result), f"{out_dir}/search/{family}")
        parts.append(scored_part(model, ctx, "test").select(F.lit(family).alias("model"), "*"))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    write_table(ctx.part("test"), f"{out_dir}/test_set")
    write_table(scores, f"{out_dir}/test_scores")
    stored = spark.read.parquet(f"{out_dir}/test_scores")
    write_table(ev.leaderboard(stored), f"{out_dir}/leaderboard")
    return stored


def default_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Test-customer scores of the four tuned model families."""
    return run_training(spark, root, fresh_output_dir(spark, "default_model_training"))


def back_test(spark: SparkSession, root: str, out_dir: str, train_cut=BACKTEST_TRAIN, test_cut=BACKTEST_TEST,
              seed: int = SEED, family: str = "logistic") -> DataFrame:
    """Learn from the year after ``train_cut`` and score the customers of the year after ``test_cut``.

    Features come from the ledger before a cut and labels from the year after it, so no score
    depends on what was posted from ``test_cut`` on.  The fitted model goes to ``out_dir/model``,
    the ROC AUC over the test customers to ``out_dir/auc``.  Where all training labels are equal,
    that label is the score (0 without training customers) and no model is saved.
    """
    t = Tables(spark, root)

    def labelled_after(cut) -> DataFrame:
        start = as_date(cut)
        end = start.replace(year=start.year + 1)
        year = t.ledger.filter((F.col("occurred_at") >= ts_lit(start)) & (F.col("occurred_at") < ts_lit(end)))
        payback = credit.payback_of(year, t.subscriptions, since=start).select("customer_id", "mean_payback_days")
        label = (F.col("mean_payback_days") > credit.LATE_PAYBACK_DAYS).cast("double")
        return materialize(payback.withColumn("label", label))

    cuts = [train_cut, test_cut]
    with ThreadPoolExecutor(max_workers=len(cuts)) as pool:
        labelled = list(pool.map(labelled_after, cuts))
    # Only customers who repay a loan in those years are learned from or scored.  Their entries are stored,
    # as features read them many times.
    earlier = t.ledger.filter(F.col("occurred_at") < ts_lit(max(map(as_date, cuts))))
    write_table(credit.entries_of(labelled[0].unionByName(labelled[1]), earlier, t.subscriptions), out_dir + "/entries")
    entries = spark.read.parquet(out_dir + "/entries")

    def customers_at(cut, labels: DataFrame) -> DataFrame:
        before = entries.filter(F.col("occurred_at") < ts_lit(cut))
        features = prep.raw_frame(materialize(credit.build_features(t.with_tables(ledger=before), cut)))
        return materialize(features.join(labels, "customer_id"))

    with ThreadPoolExecutor(max_workers=len(cuts)) as pool:
        learned, later = pool.map(customers_at, cuts, labelled)
    labels = [r[0] for r in learned.select("label").distinct().collect()]
    if len(labels) < 2:
        scored = later.withColumn("score", F.lit(float(labels[0] if labels else 0.0)))
    else:
        linear = family == "logistic"
        preparation = prep.fit_preparation(learned, *prep.leading_categories(learned), linear)
        data = train.arranged(materialize(preparation.transform(learned).select("customer_id", "label", "features")),
                              family)
        found = train.random_search(data, family, *SEARCH[family], seed)
        model = train.refit(data, preparation, family, found.best, seed)
        model.write().overwrite().save(out_dir + "/model")
        scored = train.score(model, later)
    write_table(scored.select("customer_id", "label", "mean_payback_days", "score"), out_dir + "/scores")
    stored = spark.read.parquet(out_dir + "/scores")
    write_table(ev.auc(stored), out_dir + "/auc")
    return stored


def model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of a model for customers of a later year than it learned from."""
    return back_test(spark, root, fresh_output_dir(spark, "model_backtest"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores before and after saving and reloading each model (must be equal)."""
    ctx = model_context(spark, root)
    out = fresh_output_dir(spark, "model_roundtrip")
    test = ctx.part("test")
    write_table(test, out + "/test_set")
    reloaded_test = spark.read.parquet(out + "/test_set")
    fit_families(ctx)
    parts = []
    for family in train.FAMILIES:
        model, result = fitted_model(ctx, family)
        model.write().overwrite().save(f"{out}/models/{family}")
        search = train.search_frame(spark, result)
        write_table(search, f"{out}/search/{family}")
        if set(spark.read.parquet(f"{out}/search/{family}").collect()) != set(search.collect()):
            raise RuntimeError(f"the stored search results of {family} differ from those saved")
        again = PipelineModel.load(f"{out}/models/{family}")
        before = train.score(model, test).select("customer_id", F.col("score").alias("score_before"))
        after = train.score(again, reloaded_test).select("customer_id", F.col("score").alias("score_after"))
        parts.append(before.join(after, on="customer_id").select(F.lit(family).alias("model"), "*"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    write_table(out_df, out + "/scores")  # so that reading the result again does not score again
    return spark.read.parquet(out + "/scores")


def publish_scores(spark: SparkSession, root: str, out_dir: str, model_name: str = PUBLISHED_MODEL,
                   as_of=DEFAULT_AS_OF, jdbc_url: str | None = None, table: str = "PUBLISHED_SCORES",
                   model_store: str | None = None) -> DataFrame:
    """Score every customer of the feature table with a saved model, replace the
    published table over JDBC and write the scores as CSV.

    The latest model of that name in ``model_store`` is used as it is.  Only where the store has
    none is one trained and saved there first.
    """
    model_store = model_store or out_dir + "/models"
    saved = store.load_model(spark, model_store, model_name)
    if saved:
        features = materialize(credit.build_features(Tables(spark, root), as_of))
    else:
        ctx = model_context(spark, root, as_of)
        features = ctx.features
        store.save_model(spark, model_store, model_name, fitted_model(ctx, model_name)[0], as_date(as_of))
        saved = store.load_model(spark, model_store, model_name)
    scores = train.score(saved, prep.raw_frame(features)).select(
        "customer_id", F.round("score", 4).alias("score"), F.lit(model_name).alias("model"),
        F.lit(as_date(as_of)).alias("scored_on"))
    write_table(scores, out_dir + "/scores")
    stored = spark.read.parquet(out_dir + "/scores")
    url = jdbc_url or f"jdbc:derby:{out_dir.replace('file:', '')}/published;create=true"
    (stored.write.mode("overwrite").option("truncate", False)
     .jdbc(url, table, properties={"driver": DERBY_DRIVER}))
    export_csv(stored, out_dir + "/scores_csv")
    return stored


def score_customers(spark: SparkSession, root: str, model_name: str = PUBLISHED_MODEL, as_of=DEFAULT_AS_OF,
                    model_store: str | None = None) -> DataFrame:
    """Every customer scored with the chosen saved model, published and exported."""
    return publish_scores(spark, root, fresh_output_dir(spark, "score_customers"), model_name, as_of,
                          model_store=model_store)


# ---------------------------------------------------------------------------------------
# Explanation
# ---------------------------------------------------------------------------------------

def shapley_of(spark: SparkSession, root: str, model_name: str = EXPLAINED_MODEL,
               background: int = explain.DEFAULT_BACKGROUND, permutations: int = explain.DEFAULT_PERMUTATIONS
               ) -> DataFrame:
    ctx = model_context(spark, root)
    model, _ = fitted_model(ctx, model_name)
    bg = explain.background_rows(ctx.part("train"), background, SEED)
    if model_name in ("tree", "forest"):
        return explain.exact_shapley(model, ctx.part("test"), bg, fresh_output_dir(spark, "explained_model"))
    return explain.shapley(model, ctx.part("test"), bg, permutations, SEED)


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Per test customer and feature: value, contribution to the score and base value."""
    return shapley_of(spark, root)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    return explain.importance(shapley_of(spark, root))


def feature_dependence(spark: SparkSession, root: str) -> DataFrame:
    """Mean contribution of mean_balance per value bin, split by vehicle class."""
    return explain.dependence(shapley_of(spark, root))


def medians_against(features: DataFrame, labels: DataFrame, columns=MEDIAN_FEATURES, customers: int = 3) -> DataFrame:
    """The first ``customers`` ids with label 1, each numeric feature against the rounded
    population median (a tie counts as above)."""
    chosen = [r[0] for r in labels.filter(F.col("label") == 1.0).select("customer_id")
              .orderBy("customer_id").limit(customers).collect()]
    long = features.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_e")
    ).select("customer_id", "_e.feature", "_e.value")
    med = exact_quantiles(long, "value", [0.5], ["feature"]).select(
        F.col("feature").alias("_f"), F.round("quantile", 0).alias("median"))
    picked = long.filter(F.col("customer_id").isin(*chosen)) if chosen else long.limit(0)
    joined = picked.join(F.broadcast(med), F.col("feature") == F.col("_f"), "left")
    position = F.when(F.col("value").isNull(), F.lit(None)).when(F.col("value") >= F.col("median"), "above") \
        .otherwise("below")
    return joined.select("customer_id", "feature", "value", "median", position.alias("position"))


def compare_to_median(spark: SparkSession, root: str) -> DataFrame:
    """Chosen customers' features against the population medians."""
    features = credit.build_features(Tables(spark, root))
    return medians_against(features, ev.default_labels_of(features))


# ---------------------------------------------------------------------------------------
# Evaluation on rule scores
# ---------------------------------------------------------------------------------------

def _stand_in(spark: SparkSession, root: str, models=("loans",)) -> DataFrame:
    features = credit.build_features(Tables(spark, root))
    return ev.stand_in_scores(ev.default_labels_of(features), features, models)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells at thresholds 0.10 to 0.95 of the loan-count rule score."""
    return ev.confusion(_stand_in(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and AUC at 0.5 of the loan-count rule score."""
    return ev.report(_stand_in(spark, root), 0.5)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Report per threshold with the best F1 marked."""
    return ev.sweep(_stand_in(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct score and the AUC."""
    return ev.roc(_stand_in(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision against recall at every distinct score."""
    return ev.pr(_stand_in(spark, root))


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and positive rate per score decile."""
    return ev.calibration(_stand_in(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The two rule scores at their best thresholds, by F1."""
    return ev.leaderboard(_stand_in(spark, root, ("loans", "balance")))

