"""Rollups: workflow metrics per claim and payment metrics per claim reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import max_when, min_when, any_flag
from claimloom.functions.columns import alias_columns, all_not_null
from claimloom.functions.dates import SECONDS_PER_DAY, days_between
from claimloom.functions.statuses import is_completed, step_flags
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lag

# Gaps between steps, in days, are rounded to 7 decimal places before they are averaged.
_TICKS_PER_DAY = 10**7
# Sentinel for null timestamps, so that they rank before all other timestamps.
_MIN_TIME_SENTINEL = -(2**63)


def flag_steps(log: DataFrame) -> DataFrame:
    """Select only the claim id, timestamp and keyword flags needed for ``claim_aggregates``."""
    return log.select("claim_id", "transition_ts", *alias_columns(step_flags()))


def claim_aggregates() -> dict[str, Column]:
    """Return the order-independent workflow aggregates over the output of ``flag_steps``."""
    ts_col = "transition_ts"
    return {
        "first_transition_ts": F.min(ts_col),
        "last_transition_ts": F.max(ts_col),
        "reached_approved_flag": any_flag("marks_approved"),
        "reached_approve_flag_first_ts": min_when("marks_approved", ts_col),
        "reached_settled_flag": any_flag("marks_settled"),
        "reached_settled_flag_first_ts": min_when("marks_settled", ts_col),
        "reached_payment_complete_flag": any_flag("marks_paid"),
        "reached_payment_complete_flag_first_ts": min_when("marks_paid", ts_col),
        "total_steps_count": F.count("*"),
        "cnt_action_required_status": F.count_if("marks_action"),
        "cnt_doc_missing_status": F.count_if("marks_document"),
    }


def gap_aggregates() -> dict[str, Column]:
    """Return sum and count aggregates of step gaps, for rows with ``prev_transition_ts``.

    Gaps are measured in whole elapsed seconds. They are summed as integers, so row order cannot
    affect the rounding of their mean.
    """
    gap_seconds = F.unix_seconds("transition_ts") - F.unix_seconds("prev_transition_ts")
    ticks = F.floor(gap_seconds * (_TICKS_PER_DAY / SECONDS_PER_DAY) + 0.5)
    return {"gap_ticks": F.sum(ticks), "gaps": F.count(gap_seconds)}


def mean_gap_days(gap_ticks: Column, gaps: Column) -> Column:
    """Return the mean gap in days from ``gap_aggregates``, rounded half up to 2 decimal places."""
    return F.round(F.try_divide(gap_ticks, gaps * _TICKS_PER_DAY), 2)


def workflow_columns(**gap_metrics: Column) -> list[Column]:
    """Return the workflow aggregates in output order: milestones, gap metrics, then counts."""
    milestones = claim_aggregates()
    counts = {
        "total_steps_count": milestones.pop("total_steps_count").cast("int"),
        "cnt_action_required_status": milestones.pop("cnt_action_required_status"),
        "cnt_doc_missing_status": milestones.pop("cnt_doc_missing_status"),
    }
    return alias_columns(milestones | gap_metrics | counts)


def _summarize_steps(steps: DataFrame) -> DataFrame:
    avg_gap = mean_gap_days(**gap_aggregates())
    return steps.groupBy("claim_id").agg(
        *workflow_columns(avg_days_between_steps=avg_gap)
    )


def agg_logs(log: DataFrame) -> DataFrame:
    """Aggregate first and last transition, milestones, mean gap and step counts per claim id."""
    return (
        SkewAwareGroups.of(flag_steps(log), "claim_id", ["transition_ts"])
        .with_measures(prev_transition_ts=Lag("transition_ts"))
        .reduce(_summarize_steps)
    )


def agg_logs_from_facts(status_facts: DataFrame) -> DataFrame:
    """Compute ``agg_logs`` from a stored ``fact_claim_status``, avoiding another sort."""
    return _summarize_steps(status_facts.withColumns(step_flags()))


def log_totals(log: DataFrame) -> DataFrame:
    """Compute ``agg_logs`` in a single aggregation, omitting the mean gap and null claim ids."""
    valid_steps = flag_steps(log).where(all_not_null("claim_id"))
    return valid_steps.groupBy("claim_id").agg(*alias_columns(claim_aggregates()))


def _paid_amount() -> Column:
    """Sum completed payouts; null only if every row in the group is completed with no amount."""
    return F.sum(F.when(F.col("completed"), F.col("payout_amount_usd")).otherwise(0.0))


def _flag_completed_payouts(payouts: DataFrame) -> DataFrame:
    columns = (
        "claim_reference",
        "transaction_ts",
        "payment_reference",
        "payout_amount_usd",
    )
    return payouts.select(*columns, is_completed().alias("completed"))


def payout_totals(payouts: DataFrame) -> DataFrame:
    """Compute payout status, timing and totals per non-null reference in a single aggregation."""
    return (
        _flag_completed_payouts(payouts)
        .where(all_not_null("claim_reference"))
        .groupBy("claim_reference")
        .agg(
            any_flag("completed").alias("has_completed_payout_flag"),
            _paid_amount().alias("total_payout_amount_usd"),
            F.count_distinct("payment_reference").alias("total_payout_attempts"),
            F.min("transaction_ts").alias("first_transaction_ts"),
            min_when("completed", "transaction_ts").alias("first_payout_ts"),
        )
    )


def _summarize_payments(rows: DataFrame) -> DataFrame:
    """Aggregate per payment, then per claim reference, to avoid two distinct counts."""
    ts_col = "transaction_ts"
    sort_key = F.col("moment")
    payout_days = F.when(F.col("completed"), days_between("opening_ts", ts_col))
    payments = rows.groupBy("claim_reference", "payment_reference").agg(
        F.max("completed").alias("completed"),
        _paid_amount().alias("amount"),
        F.sum(payout_days).alias("payout_days"),
        F.count(payout_days).alias("timed_payouts"),
        F.count_if(sort_key < F.col("first_paid_moment")).alias("rows_before_first"),
        F.count_if(sort_key < F.col("last_paid_moment")).alias("rows_before_last"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
        min_when("completed", ts_col).alias("first_paid_ts"),
        max_when("completed", ts_col).alias("last_paid_ts"),
    )

    def payout_rank(preceding_rows_col: str) -> Column:
        return F.when(F.max("completed"), F.sum(preceding_rows_col) + 1).cast("int")

    return payments.groupBy("claim_reference").agg(
        F.lit(1).alias("has_any_payout_flag"),
        any_flag("completed").alias("has_completed_payout_flag"),
        F.sum("amount").alias("total_payout_amount_usd"),
        F.count_if(F.col("completed") & F.isnotnull("payment_reference")).alias(
            "total_payouts"
        ),
        F.count("payment_reference").alias("total_payout_attempts"),
        F.try_divide(F.sum("payout_days"), F.sum("timed_payouts")).alias(
            "avg_payout_days"
        ),
        payout_rank("rows_before_first").alias("min_payout_steps_to_first_payout"),
        payout_rank("rows_before_last").alias("max_payout_steps_to_last_payout"),
        days_between(F.min("first_ts"), F.max("last_ts")).alias(
            "time_to_latest_payout"
        ),
        F.min("first_ts").alias("first_transaction_ts"),
        F.max("last_ts").alias("last_transaction_ts"),
        F.min("first_paid_ts").alias("first_payout_ts"),
        F.max("last_paid_ts").alias("last_payout_ts"),
    )


def agg_payout(payouts: DataFrame) -> DataFrame:
    """Aggregate amount paid, payment and attempt counts, and time to payout per claim reference.

    The two ``payout_steps`` columns are the ranks by time of the first and last completed
    transaction. Each rank is computed as 1 plus the count of earlier rows, which avoids a sort.
    """
    sort_key = F.coalesce(F.unix_micros("transaction_ts"), F.lit(_MIN_TIME_SENTINEL))
    return (
        SkewAwareGroups.of(_flag_completed_payouts(payouts), "claim_reference")
        .with_columns(moment=sort_key)
        .with_totals(
            opening_ts=F.min("transaction_ts"),
            first_paid_moment=min_when("completed", "moment"),
            last_paid_moment=max_when("completed", "moment"),
        )
        .reduce(_summarize_payments)
    )
