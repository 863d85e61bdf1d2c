"""Ranking within groups, cut at a per-group quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    limit_col: str | None = None, max_limit: int | None = None,
                    rank_name: str = "rank") -> DataFrame:
    """Rank rows within each group (``row_number`` from 1) and keep those within the quota.

    ``limit_col`` names a per-row quota column (joined from a parameter table).  Passing
    ``max_limit`` (the largest quota) adds a literal bound directly above the window, which
    lets Spark insert a partial ``WindowGroupLimit`` before the shuffle: each map task then
    ships at most ``max_limit`` rows per group, so a group as large as a whole segment
    never reaches one task in full.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    if max_limit is not None:
        ranked = ranked.filter(F.col(rank_name) <= F.lit(int(max_limit)))
    if limit_col is not None:
        ranked = ranked.filter(F.col(rank_name) <= F.col(limit_col))
    return ranked
