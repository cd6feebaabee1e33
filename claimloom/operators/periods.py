"""Fill gaps in per-period totals to produce continuous time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = "_span"
_PERIOD = "_period"


def fill_periods(
    totals_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Add missing periods to each series, zero-filling all columns except the keys and the period.

    Args:
        totals_df: At most one row per series and period, so the calendar bounds a series' length.
        period_col: A column that indexes periods by consecutive integers, such as day or month numbers.
        last: The last period of each series, inclusive.
        first: The first period of each series. Defaults to its earliest existing period.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = F.col(period_col)
    if first is not None:
        start = F.when(F.lag(period_col).over(window).isNull(), first).otherwise(start)
    end = F.coalesce(F.lead(period_col).over(window) - 1, last)

    is_observed = F.col(_PERIOD) == F.col(period_col)
    value_cols = [name for name in totals_df.columns if name not in (*keys, period_col)]
    return (
        totals_df.withColumn(_SPAN, F.sequence(start, end))
        .withColumn(_PERIOD, F.explode(_SPAN))
        .select(
            *keys,
            F.col(_PERIOD).alias(period_col),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in value_cols
            ),
        )
    )
