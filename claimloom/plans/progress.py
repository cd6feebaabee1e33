"""A compact, weighted form of the claim master for the per-vertical reports.

The full master joins every record of a claim to every step at its latest timestamp, which can cause
unbounded fan-out. Only the first of those steps can have a nonzero wait time, so a claim's progress
can be aggregated into one row, with the log sorted by claim only. Two weighted rows per claim
record then represent all of the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import flag, max_when, min_when
from claimloom.functions.columns import alias_columns, all_not_null
from claimloom.functions.dates import days_between
from claimloom.functions.statuses import is_terminal, step_flags
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import salted_join
from claimloom.operators.skew import find_hot_keys
from claimloom.operators.weighted import WEIGHT
from claimloom.plans.rollups import payout_totals
from claimloom.sources.feeds import Feeds

# The aggregate function applied to each column when merging a claim's partial progress rows.
_MERGE_AGGREGATES = {
    "step": F.min,
    "first_ts": F.min,
    "last_ts": F.max,
    "earlier_ts": F.max,
    "ties": F.sum,
    "steps": F.sum,
    "settled": F.max,
    "actions": F.sum,
    "documents": F.sum,
}
_FLAG_COLUMNS = ("marks_settled", "marks_action", "marks_document")


def to_progress_rows(log: DataFrame) -> DataFrame:
    """Convert each log row into a partial progress aggregate covering only that row.

    ``ties`` counts the steps at the claim's ``last_ts``, ``step`` is the first of them in step
    order, and ``earlier_ts`` is the latest timestamp before ``last_ts``.
    """
    flags = step_flags()
    return log.where(all_not_null("claim_id")).select(
        "claim_id",
        F.struct("TransitionType", "status_category").alias("step"),
        F.col("transition_ts").alias("first_ts"),
        F.col("transition_ts").alias("last_ts"),
        F.lit(None).cast("timestamp").alias("earlier_ts"),
        F.lit(1).alias("ties"),
        F.lit(1).alias("steps"),
        flag(flags["marks_settled"]).alias("settled"),
        flag(flags["marks_action"]).alias("actions"),
        flag(flags["marks_document"]).alias("documents"),
    )


def combine_progress(parts: DataFrame) -> DataFrame:
    """Merge partial progress aggregates, possibly pre-merged in any order, into one row per claim."""
    is_latest = F.col("last_ts") == F.col("latest_ts")
    aggregates = alias_columns(
        {name: agg_func(name) for name, agg_func in _MERGE_AGGREGATES.items()}
    )
    return (
        SkewAwareGroups.of(parts, "claim_id")
        .with_totals(latest_ts=F.max("last_ts"))
        .with_columns(
            step=F.when(is_latest, F.col("step")),
            ties=F.when(is_latest, F.col("ties")),
            earlier_ts=F.when(is_latest, F.col("earlier_ts")).otherwise(
                F.col("last_ts")
            ),
        )
        .reduce(lambda df: df.groupBy("claim_id").agg(*aggregates))
    )


def aggregate_claim_progress(log: DataFrame) -> DataFrame:
    """Aggregate the log into one progress row per non-null claim id.

    Equivalent to ``combine_progress(to_progress_rows(log))``, but shuffles only each row's
    timestamp, its step and a bitmask of its flags.
    """
    transition_ts = F.col("transition_ts")
    flags = step_flags()
    bitmask = sum(flag(flags[name]) * 2**bit for bit, name in enumerate(_FLAG_COLUMNS))
    projected_df = log.where(all_not_null("claim_id")).select(
        "claim_id",
        transition_ts,
        "TransitionType",
        "status_category",
        bitmask.alias("marks"),
    )
    settled_flag, action_flag, document_flag = (
        F.getbit("marks", F.lit(bit)) for bit in range(len(_FLAG_COLUMNS))
    )
    is_latest = transition_ts == F.col("latest_ts")
    aggregates = {
        "step": min_when(is_latest, F.struct("TransitionType", "status_category")),
        "first_ts": F.min(transition_ts),
        "last_ts": F.max(transition_ts),
        "earlier_ts": max_when(~is_latest, transition_ts),
        "ties": F.count_if(is_latest),
        "steps": F.count("*"),
        "settled": F.max(settled_flag.cast("int")),
        "actions": F.sum(action_flag),
        "documents": F.sum(document_flag),
    }
    return (
        SkewAwareGroups.of(projected_df, "claim_id")
        .with_totals(latest_ts=F.max(transition_ts))
        .reduce(lambda df: df.groupBy("claim_id").agg(*alias_columns(aggregates)))
    )


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def _tied_steps_struct(weight: Column, days: Column) -> Column:
    return F.struct(
        weight.cast("bigint").alias(WEIGHT), days.alias("ops_days_in_latest_step")
    )


def build_weighted_master(
    claims: DataFrame, progress_df: DataFrame, payout_totals_df: DataFrame | None = None
) -> DataFrame:
    """Build one master row for each claim record's first current step and one for any tied steps.

    ``weight`` is the number of master rows that a row represents. Both rows take
    ``ops_is_terminal_status`` from the first step, since a step with zero wait time is never stuck.

    Args:
        payout_totals_df: Output of ``payout_totals``. If provided, adds the ``fin_`` columns for
            the completed-payout flag and the total payout amount.
    """
    records_df = claims
    if payout_totals_df is not None:
        payout_metrics = ("has_completed_payout_flag", "total_payout_amount_usd")
        financial_cols = {f"fin_{name}": _or_zero(name) for name in payout_metrics}
        enriched_df = salted_join(claims, payout_totals_df, "claim_reference")
        records_df = enriched_df.select(*claims.columns, *alias_columns(financial_cols))

    first_step = _tied_steps_struct(F.lit(1), days_between("earlier_ts", "last_ts"))
    remaining_steps = _tied_steps_struct(F.col("ties") - 1, F.lit(0))
    joined_df = salted_join(
        records_df, progress_df, "claim_id", hot_left=find_hot_keys(claims, "claim_id")
    )
    master_df = joined_df.select(
        *records_df.columns,
        F.inline(F.array(first_step, remaining_steps)),
        flag(is_terminal("step.status_category")).alias("ops_is_terminal_status"),
        days_between("first_ts", "last_ts").alias("ops_time_to_latest_status"),
        F.col("steps").alias("ops_total_steps_count"),
        _or_zero("settled").alias("ops_reached_settled_flag"),
        _or_zero("actions").alias("ops_cnt_action_required_status"),
        _or_zero("documents").alias("ops_cnt_doc_missing_status"),
    )
    return master_df.where(F.col(WEIGHT) > 0)


def build_reporting_master(feeds: Feeds) -> DataFrame:
    """Build the weighted claim master from the three feeds; see ``build_weighted_master``."""
    return build_weighted_master(
        feeds.claims, aggregate_claim_progress(feeds.log), payout_totals(feeds.payouts)
    )
