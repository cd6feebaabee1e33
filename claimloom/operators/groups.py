"""Skew-aware window functions.

``Window.partitionBy(key)`` sends each key to one task, which fails when a single claim holds a
third of the log. ``SkewAwareGroups`` keeps that single-shuffle plan for non-hot keys. Hot-key rows
are range-partitioned into slices, one per task; each slice is windowed independently and then
adjusted using one summary row per slice. Both paths produce the same result::

    SkewAwareGroups.of(log, "claim_id", order=["transition_ts"]).with_measures(
        step=RowNumber(), previous_ts=Lag("transition_ts")
    ).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName, alias_columns
from claimloom.operators.joins import null_safe_join
from claimloom.operators.measures import (
    IS_LAST_IN_SLICE,
    SLICE_ROW_NUMBER,
    WindowMeasure,
)
from claimloom.operators.skew import HotKeys, find_hot_keys, estimate_task_count
from claimloom.sources.storage import materialize

Transform = Callable[[DataFrame], DataFrame]

_SLICE = "_slice"
_TIE_BREAK = "_tie_break"
_LOCAL_PREFIX = "_own_"
_CARRY_PREFIX = "_carry_"


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by a nullable key and optionally ordered within each group.

    ``hot`` holds the rows matching ``hot_keys`` (None if there are no hot keys) and ``ordinary``
    holds the rest. ``tasks`` is the partition count of ``ordinary`` once ``in_bounded_tasks`` has
    repartitioned it.
    """

    key: str
    order: tuple[ColumnOrName, ...]
    hot_keys: HotKeys
    ordinary: DataFrame
    hot: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[ColumnOrName] = (),
        hot_keys: HotKeys | None = None,
    ) -> SkewAwareGroups:
        """Group rows by ``key``, sampling for hot keys unless ``hot_keys`` is provided.

        The input is scanned several times if there are hot keys, so select only the required
        columns and pass expensive inputs through ``skew.materialize_if_needed``. Rows that tie in
        ``order`` should be interchangeable.
        """
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(key, tuple(order), hot_keys, df)
        is_hot = hot_keys.matches()
        return cls(key, tuple(order), hot_keys, df.where(~is_hot), df.where(is_hot))

    def in_bounded_tasks(self) -> SkewAwareGroups:
        """Repartition non-hot rows to about ``rows_per_task`` per task. Call before any window.

        Adaptive query execution sizes tasks by compressed bytes. Rows that repeat a long key use
        many times that much memory in each sort and aggregation within the task.
        """
        if self.tasks:
            return self
        num_tasks = estimate_task_count(self.ordinary)
        if num_tasks <= 1:
            return self
        num_tasks = max(
            num_tasks, self.ordinary.sparkSession.sparkContext.defaultParallelism
        )
        return replace(
            self,
            ordinary=self.ordinary.repartition(num_tasks, self.key),
            tasks=num_tasks,
        )

    def with_measures(self, **measures: WindowMeasure) -> SkewAwareGroups:
        """Add window columns that depend on row order within each group.

        This materializes the hot-key rows, so ``with_totals`` is cheaper after it than before.
        """
        if not self.order:
            raise ValueError("Measures need an order within the groups.")
        window_cols = {
            name: measure.within(self._window()) for name, measure in measures.items()
        }
        return self._with_parts(
            self.ordinary.withColumns(window_cols),
            lambda hot_df: self._join_up(
                self._measure_slices(hot_df, measures), measures
            ),
        )

    def with_totals(self, **aggregates: Column) -> SkewAwareGroups:
        """Add aggregates computed over the entire group to each of its rows."""
        full_frame = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def join_totals(hot_df: DataFrame) -> DataFrame:
            # Safe to broadcast: one row per hot key, and at most two hot keys per shuffle partition.
            totals_df = F.broadcast(
                hot_df.groupBy(self.key).agg(*alias_columns(aggregates))
            )
            return null_safe_join(hot_df, totals_df, [self.key])

        window_cols = {
            name: aggregate.over(full_frame) for name, aggregate in aggregates.items()
        }
        return self._with_parts(self.ordinary.withColumns(window_cols), join_totals)

    def with_columns(self, **columns: Column) -> SkewAwareGroups:
        """Add columns computed from row-level expressions."""
        return self._with_parts(
            self.ordinary.withColumns(columns),
            lambda hot_df: hot_df.withColumns(columns),
        )

    def where(self, condition: Column) -> SkewAwareGroups:
        """Filter rows. Subsequent measures and totals use only the matching rows."""
        return self._with_parts(
            self.ordinary.where(condition), lambda hot_df: hot_df.where(condition)
        )

    def reduce(self, aggregate: Transform) -> DataFrame:
        """Apply aggregations that all group by the key and, optionally, additional columns.

        For non-hot keys, the aggregations and any preceding windows share one shuffle. Hot keys are
        partially aggregated within each task before the shuffle.
        """
        ordinary_df = aggregate(
            self.ordinary if self.tasks else self.ordinary.repartition(self.key)
        )
        if self.hot is None:
            return ordinary_df
        hot_df = aggregate(self.hot.drop(_SLICE, SLICE_ROW_NUMBER))
        # Co-partition both sides so a later window or join on the key needs no extra shuffle.
        return ordinary_df.unionByName(
            hot_df.repartition(self.tasks, self.key) if self.tasks else hot_df
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_SLICE, SLICE_ROW_NUMBER))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    def _with_parts(
        self, ordinary_df: DataFrame, transform_hot: Transform
    ) -> SkewAwareGroups:
        hot_df = None if self.hot is None else transform_hot(self.hot)
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def _measure_slices(
        self, hot_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Assign rows to slices, if not already assigned, and compute slice-local measures.

        Rows are first repartitioned round-robin, which is deterministic across task retries. The
        partition id then breaks ties, so even duplicate rows are spread across slices. The result
        is materialized because Spark resamples the range boundaries for every plan.
        """
        num_slices = sum(self.hot_keys.tasks.values())
        order = (SLICE_ROW_NUMBER,)
        if _SLICE not in hot_df.columns:
            order = self.order
            hot_df = (
                hot_df.repartition(num_slices)
                .withColumn(_TIE_BREAK, F.spark_partition_id())
                .repartitionByRange(num_slices, self.key, *order, _TIE_BREAK)
                .select(*hot_df.columns, F.spark_partition_id().alias(_SLICE))
            )
        window = Window.partitionBy(_SLICE, self.key).orderBy(*order)
        columns = {
            _LOCAL_PREFIX + name: measure.within(window)
            for name, measure in measures.items()
        }
        columns[SLICE_ROW_NUMBER] = F.row_number().over(window)
        columns[IS_LAST_IN_SLICE] = F.lead(_SLICE).over(window).isNull()
        return materialize(
            hot_df.repartitionById(num_slices, _SLICE).withColumns(columns)
        )

    def _join_up(
        self, sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        summary_window = Window.partitionBy(self.key).orderBy(_SLICE)
        summary_cols, carry_cols, final_cols = {}, {}, {}
        for name, measure in measures.items():
            local_name = _LOCAL_PREFIX + name
            carry_name = _CARRY_PREFIX + name
            summary_cols[carry_name] = measure.summary(F.col(local_name))
            carry_cols[carry_name] = measure.carry(F.col(carry_name), summary_window)
            final_cols[name] = measure.continued(F.col(local_name), F.col(carry_name))

        # One row per (slice, hot key), so the size is bounded by the number of shuffle partitions.
        carry_df = (
            sliced_df.where((F.col(SLICE_ROW_NUMBER) == 1) | F.col(IS_LAST_IN_SLICE))
            .groupBy(_SLICE, self.key)
            .agg(*alias_columns(summary_cols))
            .withColumns(carry_cols)
        )
        joined_df = null_safe_join(
            sliced_df, F.broadcast(carry_df), [_SLICE, self.key], "left"
        )
        return joined_df.withColumns(final_cols).drop(
            IS_LAST_IN_SLICE, *carry_cols, *(_LOCAL_PREFIX + n for n in measures)
        )
