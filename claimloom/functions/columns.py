"""General-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Supports Parquet predicate pushdown, unlike ``dropna``."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(F.trim(text))
