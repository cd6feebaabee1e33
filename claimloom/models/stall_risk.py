"""Predict whether a claim will stall in a status at the time it enters that status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between, midnight
from claimloom.functions.statuses import STUCK_AFTER_DAYS, is_terminal, step_flags
from claimloom.models.features import bucketize, cross_features, to_category
from claimloom.models.training import BinaryClassificationTask, backtest
from claimloom.operators.joins import salted_join
from claimloom.operators.measures import Lead, RowNumber, Lag
from claimloom.plans.claims import merge_claim_records
from claimloom.plans.facts import group_claim_steps

STALL_TASK = BinaryClassificationTask("stalled", "stall_probability")


def is_stalled(as_of: date) -> Column:
    """Check if a step exceeds ``STUCK_AFTER_DAYS`` by ``next_ts``, or ``as_of`` for a last step."""
    return (
        days_between("transition_ts", F.coalesce("next_ts", midnight(as_of)))
        > STUCK_AFTER_DAYS
    )


def _step_features() -> dict[str, Column]:
    """Build features using only the current step, earlier steps and static claim attributes."""
    category = to_category("status_category")
    vertical = to_category("insurance_vertical")
    return {
        "category": category,
        "vertical": vertical,
        "claim_type": to_category("claim_type_category"),
        "stage": cross_features(vertical, category),
        "wording": cross_features(category, *step_flags().values()),
        "transition_type": cross_features(category, to_category("TransitionType")),
        "steps_so_far": bucketize("step_sequence", 2, 4, 8, 16, 32, 64),
        "previous_wait": bucketize(
            days_between("previous_ts", "transition_ts"), 1, 3, 8, 15, 31
        ),
    }


def stall_risk_model(
    claims: DataFrame, log: DataFrame, split_day: date, as_of: date, output_dir: str
) -> DataFrame:
    """Train on open steps before ``split_day`` and score every open step on or after it.

    A claim's last step is unlabelled unless it has exceeded the stall threshold by ``as_of``.
    """
    label = F.when(is_stalled(as_of), 1).when(all_not_null("next_ts"), 0)
    steps = (
        group_claim_steps(log.where(all_not_null("claim_id")), through="status_label")
        .with_measures(
            step_sequence=RowNumber(),
            previous_ts=Lag("transition_ts"),
            next_ts=Lead("transition_ts"),
        )
        .where(all_not_null("transition_ts") & ~is_terminal())
        .with_columns(step_sequence=F.col("step_sequence").cast("int"), stalled=label)
    )
    labelled = salted_join(
        steps.rows(), merge_claim_records(claims), "claim_id", hot_left=steps.hot_keys
    )
    is_train = F.col("transition_ts") < midnight(split_day)
    return backtest(
        labelled,
        ["claim_id", "step_sequence"],
        _step_features(),
        is_train,
        STALL_TASK,
        output_dir,
    )
