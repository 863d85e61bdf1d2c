"""Preparation of the late-repayment model inputs.

Cleaning rules and category lists are parameters; statistics that the model depends on
(medians, means, deviations, category levels) are fitted on the training part only and
then fixed into the pipeline, so validation and test rows never leak into them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollworks.functions import norm_lower, slugify
from tollworks.operators.joins import bounded_broadcast
from tollworks.operators.sequence import exact_quantiles, ranked_with_sizes

RAW_NUMERIC = ["loans", "loans_highway", "loans_parking", "loans_membership", "uses_highway", "uses_parking",
               "uses_membership", "mean_balance"]
IMPUTED = ["age", "mean_top_up"]
CATEGORICAL = ["vehicle_class", "debt_state", "sex", "marital", "state", "plan", "is_person"]
FEATURES = RAW_NUMERIC + IMPUTED + CATEGORICAL
AGE_RANGE = (18, 76)
KEEP_STATES, KEEP_PLANS = 6, 3
OTHER, MISSING = "other", "missing"
DEFAULT_SEED = 42
SPLIT_CUTS = (0.5, 0.75)


def clean_categories_of(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Vehicle class lower-cased (NULL or blank: light); sex 1 male, 2 female, else male;
    marital 1 single, 2 married, else other; a missing debt state means no loan.

    With ``keep_missing`` an unknown vehicle class or sex is a level of its own, 'missing'."""
    vc = norm_lower("vehicle_class")
    return df.select(
        "customer_id",
        F.when(vc != "", vc).otherwise(MISSING if keep_missing else "light").alias("vehicle_class"),
        F.when(F.col("sex_code") == 2, "female").when(F.col("sex_code") == 1, "male")
        .otherwise(MISSING if keep_missing else "male").alias("sex"),
        F.when(F.col("marital_code") == 1, "single").when(F.col("marital_code") == 2, "married")
        .otherwise("other").alias("marital"),
        F.coalesce(F.col("debt_state"), F.lit("no_loan")).alias("debt_state"))


def leading_values(df: DataFrame, value, n: int) -> list[str]:
    """The ``n`` non-NULL values with most rows (ties by value ascending); a bounded list."""
    counts = (df.select(value.alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    return [r[0] for r in counts.orderBy(F.col("_n").desc(), F.col("_v")).limit(n).collect()]


def collapse_categories_of(df: DataFrame, states: list[str] | None = None, plans: list[str] | None = None) -> DataFrame:
    """State slugs and plans outside the leading ones become 'other'."""
    slug = slugify("state")
    states = states if states is not None else leading_values(df, slug, KEEP_STATES)
    plans = plans if plans is not None else leading_values(df, F.col("plan"), KEEP_PLANS)
    return df.select(
        "customer_id",
        F.when(slug.isin(*states), slug).otherwise(F.lit(OTHER)).alias("state"),
        F.when(F.col("plan").isin(*plans), F.col("plan")).otherwise(F.lit(OTHER)).alias("plan"))


def stratified_split_of(labels: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """50/25/25 split within each label, ordered by md5 of 'seed:customer_id' (then id).

    Positions within a label come from the global numbering operator, so the split does
    not depend on partitioning and never gathers a label into one task."""
    keyed = labels.select("customer_id", "label",
                          F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string"))).alias("_h"))
    numbered, sizes = ranked_with_sizes(keyed, [F.col("_h").asc(), F.col("customer_id").asc()], ["label"], "_r", 0)
    joined = numbered.join(bounded_broadcast(sizes.withColumnRenamed("label", "_l")),
                           F.col("label").eqNullSafe(F.col("_l")), "inner")
    n = F.col("_n")
    split = (F.when(F.col("_r") < F.floor(n * SPLIT_CUTS[0]), "train")
             .when(F.col("_r") < F.floor(n * SPLIT_CUTS[1]), "validation").otherwise("test"))
    return joined.select("customer_id", "label", split.alias("split"))


def clip_age(c="age"):
    col = F.col(c) if isinstance(c, str) else c
    lo, hi = AGE_RANGE
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi))).cast("double")


def training_medians(train: DataFrame) -> dict[str, float | None]:
    """Exact medians of clipped age and mean top-up over non-NULL training values."""
    long = train.select(F.explode(F.array(
        F.struct(F.lit("age").alias("c"), clip_age("age").alias("v")),
        F.struct(F.lit("mean_top_up").alias("c"), F.col("mean_top_up").cast("double").alias("v")))).alias("_e")
    ).select("_e.c", "_e.v")
    rows = exact_quantiles(long, "v", [0.5], ["c"]).collect()
    found = {r["c"]: r["quantile"] for r in rows}
    return {c: found.get(c) for c in IMPUTED}


def imputer_stage(medians: dict[str, float | None]) -> Transformer:
    """A saveable stage that clips age and fills both columns with the fixed medians."""
    def lit(v):
        return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v))
    lo, hi = AGE_RANGE
    stmt = ("SELECT *, "
            # greatest() skips NULL, so a missing age is told apart first
            f"CASE WHEN age_raw IS NULL THEN {lit(medians['age'])} "
            f"ELSE CAST(least(greatest(age_raw, {lo}), {hi}) AS DOUBLE) END AS age, "
            f"coalesce(CAST(mean_top_up_raw AS DOUBLE), {lit(medians['mean_top_up'])}) AS mean_top_up "
            "FROM __THIS__")
    return SQLTransformer(statement=stmt)


def standardizer_stage(train: DataFrame, cols: list[str]) -> Transformer:
    """Centre and scale by training mean and population deviation, fixed into a stage."""
    row = train.agg(*[F.avg(c).alias("m_" + c) for c in cols], *[F.stddev_pop(c).alias("s_" + c) for c in cols]).first()
    parts = []
    for c in cols:
        m, s = row["m_" + c] or 0.0, row["s_" + c] or 0.0
        scale = s if s and s > 0 else 1.0
        parts.append(f"(CAST({c} AS DOUBLE) - {float(m)!r}) / {float(scale)!r} AS z_{c}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


FEATURE_SOURCES = {c: c for c in RAW_NUMERIC}
FEATURE_SOURCES.update({"age": "age_raw", "mean_top_up": "mean_top_up_raw", "vehicle_class": "vehicle_class",
                        "debt_state": "debt_state", "sex": "sex", "marital": "marital", "state": "state_slug",
                        "plan": "plan_raw", "is_person": "is_person"})
RAW_COLUMNS = list(FEATURE_SOURCES.values())
NUMERIC_RAW = RAW_NUMERIC + ["age_raw", "mean_top_up_raw"]


def raw_frame(features: DataFrame) -> DataFrame:
    """Model inputs before fitting: numeric columns as double, categories cleaned, state
    slugged and plan as stored (collapsed later by a fitted stage).  A customer without
    loans, uses or entries has counts and a mean balance of 0."""
    cleaned = clean_categories_of(features)
    base = features.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RAW_NUMERIC],
        F.col("age").cast("double").alias("age_raw"), F.col("mean_top_up").cast("double").alias("mean_top_up_raw"),
        slugify("state").alias("state_slug"), F.col("plan").alias("plan_raw"),
        F.col("is_person").cast("string").alias("is_person"))
    return base.join(cleaned, on="customer_id", how="inner").select("customer_id", *RAW_COLUMNS)


def model_frame(labels: DataFrame, features: DataFrame, split: DataFrame) -> DataFrame:
    """Labelled customers with raw inputs and their split part."""
    raw = raw_frame(features.join(labels.select("customer_id"), on="customer_id", how="left_semi"))
    return (raw.join(labels.select("customer_id", "label"), on="customer_id")
            .join(split.select("customer_id", "split"), on="customer_id")
            .select("customer_id", "label", "split", *RAW_COLUMNS))


def _sql_text(v: str) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def collapse_stage(states: list[str], plans: list[str]) -> Transformer:
    """A saveable stage mapping states and plans outside the kept lists to 'other'."""
    def case(col: str, kept: list[str], out: str) -> str:
        if not kept:
            return f"'{OTHER}' AS {out}"
        return (f"CASE WHEN {col} IN ({', '.join(_sql_text(v) for v in kept)}) THEN {col} "
                f"ELSE '{OTHER}' END AS {out}")
    return SQLTransformer(statement="SELECT *, " + case("state_slug", states, "state") + ", " +
                          case("plan_raw", plans, "plan") + " FROM __THIS__")


def leading_categories(frame: DataFrame) -> tuple[list[str], list[str]]:
    """Kept states and plans of a labelled input (bounded lists)."""
    return (leading_values(frame, F.col("state_slug"), KEEP_STATES),
            leading_values(frame, F.col("plan_raw"), KEEP_PLANS))


def level_stage(levels: dict[str, list[str]]) -> tuple[Transformer, list[str]]:
    """A saveable stage with one 0/1 column per level but the first, and the names of those columns.
    A value that was not among the levels counts as the first."""
    flags = {f"{c}_{i}": f"CASE WHEN {c} = {_sql_text(v)} THEN 1D ELSE 0D END"
             for c, values in levels.items() for i, v in enumerate(values) if i}
    columns = "".join(f", {expression} AS {name}" for name, expression in flags.items())
    return SQLTransformer(statement=f"SELECT *{columns} FROM __THIS__"), list(flags)


def fit_preparation(train: DataFrame, states: list[str], plans: list[str], linear: bool = False) -> PipelineModel:
    """Fit the preparation on training rows: collapse, impute, encode, (standardise),
    assemble.

    Trees get every one-hot level; the linear model drops the alphabetically first level
    of each categorical and sees standardised numeric inputs."""
    medians = training_medians(train.select(F.col("age_raw").alias("age"),
                                            F.col("mean_top_up_raw").alias("mean_top_up")))
    collapse = collapse_stage(states, plans)
    imputer = imputer_stage(medians)
    numeric = RAW_NUMERIC + IMPUTED
    if linear:
        cleaned = imputer.transform(collapse.transform(train))
        found = cleaned.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in CATEGORICAL]).first()
        levels, flags = level_stage({c: found[c] for c in CATEGORICAL})
        assembler = VectorAssembler(inputCols=[f"z_{c}" for c in numeric] + flags, outputCol="features",
                                    handleInvalid="keep")
        return Pipeline(stages=[collapse, imputer, levels, standardizer_stage(cleaned, numeric), assembler]).fit(train)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            dropLast=False, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORICAL], outputCol="features",
                                handleInvalid="keep")
    return Pipeline(stages=[collapse, imputer, *indexers, encoder, assembler]).fit(train)


def feature_names(prepared: DataFrame, column: str = "features") -> list[str]:
    """Names of the assembled vector's slots, read from its ML attribute metadata."""
    meta = prepared.schema[column].metadata.get("ml_attr", {})
    attrs = []
    for kind in meta.get("attrs", {}).values():
        attrs += kind
    return [a["name"] for a in sorted(attrs, key=lambda a: a["idx"])]
