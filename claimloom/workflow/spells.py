"""Status spells: contiguous periods that a claim spends in one status category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import min_when
from claimloom.functions.dates import days_between, elapsed_days
from claimloom.functions.statuses import (
    UNDECIDED_CATEGORIES,
    in_categories,
    is_terminal,
)
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lead, RowNumber, Lag
from claimloom.workflow.histories import (
    filter_categorized_steps,
    category_steps,
    filter_timestamped_steps,
)


def spell_starts(steps: SkewAwareGroups) -> SkewAwareGroups:
    """Keep the first of each run of consecutive steps with the same ``category``.

    Adds ``step`` (row number), ``steps`` (the claim's total) and ``came_from`` (previous category).
    """
    category_changed = ~F.col("category").eqNullSafe(F.col("came_from"))
    return (
        steps.with_measures(step=RowNumber(), came_from=Lag("category"))
        .with_totals(steps=F.count("*"))
        .where((F.col("step") == 1) | category_changed)
    )


def status_spells(log: DataFrame) -> DataFrame:
    """Return one row per spell, with the dwell time measured *after* entering the category.

    A claim's last spell is still open, so its ``left_ts`` and ``dwell_days`` are null.
    """
    spells = spell_starts(category_steps(filter_timestamped_steps(log))).with_measures(
        spell_no=RowNumber(), left_ts=Lead("transition_ts"), next_step=Lead("step")
    )
    return spells.rows().select(
        "claim_id",
        F.col("spell_no").cast("int"),
        "category",
        (F.coalesce("next_step", F.col("steps") + 1) - F.col("step")).alias(
            "step_count"
        ),
        F.col("transition_ts").alias("entered_ts"),
        "left_ts",
        elapsed_days("transition_ts", "left_ts").alias("dwell_days"),
    )


def _summarize_rework(spells: DataFrame) -> DataFrame:
    """Aggregate rework per claim, counting each repeat spell in a category as a return."""
    per_category = spells.groupBy("claim_id", "category").agg(
        (F.count("*") - 1).alias("returns"),
        (F.sum("days") - F.min_by("days", "step")).alias("rework_days"),
        F.count_if("reopens").alias("reopenings"),
        min_when("reopens", F.struct("step", "transition_ts", "came_from")).alias(
            "reopening"
        ),
    )
    return per_category.groupBy("claim_id").agg(
        F.sum("returns").alias("return_count"),
        F.sum("reopenings").alias("reopen_count"),
        F.min("reopening")["transition_ts"].alias("first_reopened_ts"),
        F.min("reopening")["came_from"].alias("reopened_from"),
        F.sum("rework_days").alias("rework_days"),
    )


def rework_and_reopening(log: DataFrame) -> DataFrame:
    """Find claims that revisit a category or move from a terminal category to an undecided one.

    ``rework_days`` is the total calendar days of the repeat spells that have ended.
    """
    return (
        spell_starts(category_steps(filter_categorized_steps(log)))
        .with_measures(left_ts=Lead("transition_ts"))
        .with_columns(
            days=F.coalesce(days_between("transition_ts", "left_ts"), F.lit(0)),
            reopens=is_terminal("came_from")
            & in_categories("category", *UNDECIDED_CATEGORIES),
        )
        .reduce(_summarize_rework)
        .where((F.col("return_count") > 0) | (F.col("reopen_count") > 0))
    )
