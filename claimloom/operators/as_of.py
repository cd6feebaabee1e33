"""As-of join: match rows to the nearest earlier or later row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import LastNonNull

_IS_LEFT = "_is_left"


def as_of_join(
    left: DataFrame, right: DataFrame, join_key: str, ts_col: str, forward: bool = False
) -> DataFrame:
    """Join each left row to the right-side values for its key as of its timestamp.

    Both sides must have ``join_key`` and ``ts_col`` and share no other column. Every other right
    column is filled with its latest non-null value at or before the left row's timestamp, with ties
    going to the greatest right row; wrap columns in a struct to take them from the same row. With
    ``forward``, the earliest value at or after the timestamp is used, with ties going to the
    smallest row. Null keys and timestamps never match.

    The two sides are unioned and sorted, which avoids generating candidate row pairs.
    """
    value_cols = [name for name in right.columns if name not in (join_key, ts_col)]
    unioned = left.withColumn(_IS_LEFT, F.lit(True)).unionByName(
        right.where(all_not_null(join_key, ts_col)).withColumn(_IS_LEFT, F.lit(False)),
        allowMissingColumns=True,
    )
    direction = F.desc_nulls_first if forward else F.asc_nulls_first
    tie_break = F.desc if forward else F.asc
    order_by = [direction(ts_col), _IS_LEFT, *map(tie_break, value_cols)]
    return (
        SkewAwareGroups.of(unioned, join_key, order_by)
        .with_measures(**{name: LastNonNull(name) for name in value_cols})
        .rows()
        .where(_IS_LEFT)
        .select(*left.columns, *value_cols)
    )
