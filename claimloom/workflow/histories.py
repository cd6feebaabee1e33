"""Status log views shared by the workflow analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import min_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import utc_day
from claimloom.functions.statuses import is_terminal
from claimloom.operators.groups import SkewAwareGroups
from claimloom.plans.facts import group_claim_steps


def filter_timestamped_steps(log: DataFrame) -> DataFrame:
    """Return log rows with a non-null claim ID and timestamp."""
    return log.where(all_not_null("claim_id", "transition_ts"))


def filter_categorized_steps(log: DataFrame) -> DataFrame:
    """Return log rows with a non-null claim ID, timestamp and status category."""
    return filter_timestamped_steps(log).where(all_not_null("status_category"))


def category_steps(log: DataFrame) -> SkewAwareGroups:
    """Group rows by claim in step order, adding the lowercased status category as ``category``."""
    steps = group_claim_steps(log, through="status_category")
    return steps.with_columns(category=F.lower("status_category"))


def last_logged_day(log: DataFrame) -> Column:
    """Return the latest UTC date in the log as a scalar subquery."""
    return log.agg(utc_day(F.max("transition_ts"))).scalar()


def claim_lifetimes(log: DataFrame) -> DataFrame:
    """Return each claim's ``opened_ts`` (first step) and ``resolved_ts`` (first terminal step)."""
    return (
        filter_timestamped_steps(log)
        .groupBy("claim_id")
        .agg(
            F.min("transition_ts").alias("opened_ts"),
            min_when(is_terminal(), "transition_ts").alias("resolved_ts"),
        )
    )
