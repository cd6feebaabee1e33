"""Conditional and null-safe aggregates. Null conditions are treated as false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName, as_column


def flag(condition: ColumnOrName) -> Column:
    """Return 1 for rows that match the condition, otherwise 0."""
    return F.when(as_column(condition), 1).otherwise(0)


def any_flag(condition: ColumnOrName) -> Column:
    """Return 1 if any row in the group matches the condition, otherwise 0."""
    return F.max(flag(condition))


def min_when(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the minimum over rows that match the condition, or null if none match."""
    return F.min(F.when(as_column(condition), as_column(value)))


def max_when(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the maximum over rows that match the condition, or null if none match."""
    return F.max(F.when(as_column(condition), as_column(value)))


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_when(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the sum over rows that match the condition, or 0 if none match."""
    return total(F.when(as_column(condition), as_column(value)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the mean of the non-null values, using ``weight`` as a frequency weight."""
    value = as_column(value).cast("double")
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def rate_pct(flag_column: ColumnOrName) -> Column:
    """Return the percentage of rows flagged 1. Scaling before averaging keeps .5 values exact."""
    return F.avg(as_column(flag_column) * 100)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(value) < F.max(value)
