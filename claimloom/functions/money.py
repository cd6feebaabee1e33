"""Column expressions for USD amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName, as_column


def is_finite(amount: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf


def to_cents(amount: ColumnOrName) -> Column:
    """Cast a finite amount to a two-place decimal for exact sums, rounding half away from zero.

    Amounts and sums must stay below 1e36, the limit at Spark's maximum decimal precision.
    """
    return as_column(amount).cast("decimal(38, 2)")
