"""Window functions that can be computed per slice; see ``groups.SkewAwareGroups``.

When a key's ordered rows are split into slices, ``within`` first computes each row's slice-local
value. Each slice is then reduced to a single ``summary`` value, and its ``carry`` is derived from
the other slices' summaries. Finally, ``continued`` combines the local value with the carry.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName

# Helper columns on sliced rows: the row number within the slice and a flag for its last row.
SLICE_ROW_NUMBER = "_place"
IS_LAST_IN_SLICE = "_ends_slice"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class WindowMeasure(ABC):
    """A window function whose value depends on row order within a key."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the measure as if the window contained all rows of the key."""

    def summary(self, local_value: Column) -> Column:
        """Aggregate a slice's first and last rows into the value that other slices depend on."""
        return F.max_by(local_value, SLICE_ROW_NUMBER)

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the key's ordered slice summaries."""

    @abstractmethod
    def continued(self, local_value: Column, carry: Column) -> Column:
        """Combine the slice-local value and the carry into the result over all rows of the key."""


class _CumulativeMeasure(WindowMeasure):
    """A measure that is offset by the total of all preceding slices."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(summary_window))

    def continued(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(carry, F.lit(0)) + local_value


class RowNumber(_CumulativeMeasure):
    """The 1-based row number, as a bigint."""

    def within(self, window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("bigint")


@dataclass
class RunningSum(_CumulativeMeasure):
    """The cumulative sum of a non-null value up to and including the current row."""

    value: ColumnOrName

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(window))


@dataclass
class Lag(WindowMeasure):
    """The previous row's value, or null for the first row."""

    value: ColumnOrName

    def within(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def summary(self, local_value: Column) -> Column:
        return F.max_by(self.value, SLICE_ROW_NUMBER)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def continued(self, local_value: Column, carry: Column) -> Column:
        return F.when(F.col(SLICE_ROW_NUMBER) == 1, carry).otherwise(local_value)


@dataclass
class Lead(WindowMeasure):
    """The next row's value, or null for the last row."""

    value: ColumnOrName

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def summary(self, local_value: Column) -> Column:
        return F.min_by(self.value, SLICE_ROW_NUMBER)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def continued(self, local_value: Column, carry: Column) -> Column:
        return F.when(F.col(IS_LAST_IN_SLICE), carry).otherwise(local_value)


@dataclass
class LastNonNull(WindowMeasure):
    """The last non-null value up to and including the current row (forward fill)."""

    value: ColumnOrName

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_cumulative_frame(window))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(_preceding_frame(summary_window))

    def continued(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)
