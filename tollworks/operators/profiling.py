"""Data profiling operators: nulls, keys, duplicates, summaries, frequencies, bins.

Each profile is one or two aggregations over the table.  Wide profiles (one figure per
column) are computed in a single pass and unpivoted afterwards, so a table is scanned
once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollworks.operators.sequence import exact_quantiles, quantile_columns


def _stack(df: DataFrame, entries: list[tuple], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry; each entry is a tuple of Columns."""
    structs = [F.struct(*[v.alias(n) for v, n in zip(entry, names)]) for entry in entries]
    return df.select(F.explode(F.array(*structs)).alias("_e")).select(*[F.col("_e." + n).alias(n) for n in names])


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, Spark type name, row count, NULL count and
    percentage.  Blank text is not NULL; repeated rows count each time."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        entries.append((F.lit(field.name), F.lit(i + 1), F.lit(field.dataType.simpleString()),
                        F.col("_rows"), F.col(f"_n{i}")))
    long = _stack(wide, entries, ["column", "position", "data_type", "rows", "nulls"])
    pct = F.try_divide(F.col("nulls").cast("double") * 100.0, F.col("rows").cast("double"))
    return long.select("column", F.col("position").cast("int").alias("position"), "data_type",
                       F.col("rows").cast("long").alias("rows"), F.col("nulls").cast("long").alias("nulls"),
                       pct.alias("null_pct"))


def key_profile(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL count, distinct count, largest multiplicity and number of repeated keys.

    Two-level aggregation: counts per value (combined on the map side, so one hot value
    costs one row per task), then a single summary row.
    """
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    return per_value.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("non_null"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.coalesce(F.max("_c"), F.lit(0)).cast("long").alias("max_multiplicity"),
        F.count_if(F.col("_c") > 1).cast("long").alias("repeated_keys"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys in more than one row: row count and number of distinct whole rows."""
    versions = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = versions.groupBy(key).agg(F.sum("_c").cast("long").alias("copies"),
                                        F.count(F.lit(1)).cast("long").alias("distinct_versions"))
    return per_key.filter(F.col("copies") > 1)


QUARTILES = {0.25: "p25", 0.5: "p50", 0.75: "p75"}


def describe_columns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per (group, column).

    Columns are unpivoted to (group, column, value) so one aggregation and one exact
    quantile pass serve every column.
    """
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(*by, F.explode(F.array(*entries)).alias("_e")).select(*by, "_e.column", "_e.value")
    keys = list(by) + ["column"]
    moments = long.groupBy(*keys).agg(
        F.count("value").cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = quantile_columns(exact_quantiles(long, "value", list(QUARTILES), keys), keys, QUARTILES).drop("kept")
    cond = [moments[k].eqNullSafe(quart[k]) for k in keys]
    out = moments.join(quart, cond, "left").select(
        *[moments[k] for k in keys], "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency and share of each value, NULL included.  The number of rows comes from a
    scalar subquery, so distinct values are never gathered in one task."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows").cast("double") / total)


def histogram(df: DataFrame, column: str, lo: float, hi: float, width: float) -> DataFrame:
    """Counts in fixed-width bins from ``lo``; values outside [lo, hi] or NULL are left
    out and ``hi`` itself falls in the last bin."""
    x = F.col(column).cast("double")
    last = int(round((hi - lo) / width)) - 1
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(last)).cast("int")
    counted = (df.filter(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi)))
               .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("rows")))
    return counted.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                          (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_hi"), "rows")


def date_range(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Earliest and latest non-NULL value and the NULL count of each date or time column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count_if(F.col(c).isNull()).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    entries = [(F.lit(table_name), F.lit(c), F.col(f"_lo{i}").cast("timestamp_ntz"),
                F.col(f"_hi{i}").cast("timestamp_ntz"), F.col(f"_n{i}").cast("long")) for i, c in enumerate(columns)]
    return _stack(wide, entries, ["table_name", "column", "earliest", "latest", "nulls"])


def column_report(df: DataFrame) -> DataFrame:
    """Per column: type, rows, NULLs, NULL percentage, distinct non-NULL values, smallest
    and largest non-NULL value as text (booleans false < true, text by code point).

    Values are unpivoted to (column, text, typed rank key) so one aggregation over
    (column, value) serves the distinct counts of all columns.
    """
    nulls = null_profile(df).select("column", "data_type", "rows", "nulls", "null_pct")
    extremes = df.agg(*[F.min(F.col(f"`{c}`")).cast("string").alias(f"_min{i}") for i, c in enumerate(df.columns)],
                      *[F.max(F.col(f"`{c}`")).cast("string").alias(f"_max{i}") for i, c in enumerate(df.columns)])
    ext = _stack(extremes, [(F.lit(c), F.col(f"_min{i}"), F.col(f"_max{i}")) for i, c in enumerate(df.columns)],
                 ["column", "min_value", "max_value"])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
               for c in df.columns]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column", "_e.value")
    distinct = (long.filter(F.col("value").isNotNull()).distinct()
                .groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("distinct_values")))
    return (nulls.join(distinct, on="column", how="left").join(ext, on="column", how="left")
            .select("column", "data_type", "rows", "nulls", "null_pct",
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
                    "min_value", "max_value"))
