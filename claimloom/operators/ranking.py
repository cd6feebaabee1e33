"""Skew-aware ranking that avoids processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import LastNonNull, RowNumber, Lag

_GLOBAL_KEY = "_everything"
_PARTIAL_RANK_BUCKETS = 1024


def top_per_group(
    df: DataFrame, key: str, order: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered in ``rank_col``. Rows must be distinct.

    Rows are first ranked within hash buckets, so a group's final ranking processes at most
    ``limit`` rows per bucket.
    """

    def select_top_rows(
        candidates_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).where(
            F.col(rank_col) <= limit
        )

    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_PARTIAL_RANK_BUCKETS))
    return select_top_rows(select_top_rows(df, key, bucket), key)


def with_rank(
    groups: SkewAwareGroups, value_col: str, rank_col: str
) -> SkewAwareGroups:
    """Add each row's rank within its group as ``rank_col``, with gaps after ties like SQL ``RANK``.

    The groups must be ordered by ``value_col``. Nulls tie with each other.
    """
    is_new_value = ~F.col(value_col).eqNullSafe(F.col("_previous")) | (
        F.col("_position") == 1
    )
    numbered_groups = groups.with_measures(
        _position=RowNumber(), _previous=Lag(value_col)
    )
    return numbered_groups.with_measures(
        **{rank_col: LastNonNull(F.when(is_new_value, F.col("_position")))}
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> SkewAwareGroups:
    """Rank all rows as a single group by descending ``value_col``, with gaps after ties."""
    global_group = SkewAwareGroups.of(
        df.withColumn(_GLOBAL_KEY, F.lit(0)), _GLOBAL_KEY, [F.desc(value_col)]
    )
    return with_rank(global_group, value_col, rank_col)
