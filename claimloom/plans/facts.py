"""Fact tables: the three feeds enriched with policy flags and per-claim sequence numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import active_as_of, within_period
from claimloom.operators.events import sequence_events
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import RowNumber
from claimloom.sources.feeds import CLAIMS, LOG, PAYOUTS

# All remaining columns break timestamp ties, so only exact duplicates still tie and numbering is
# deterministic across runs. All columns sort ascending, nulls first.
STEP_ORDER = (
    "transition_ts",
    "TransitionType",
    "status_category",
    "status_label",
    "claim_reference",
)
PAYMENT_ORDER = (
    "transaction_ts",
    "payment_reference",
    "payout_status",
    "payout_amount_usd",
    "quote_id",
)


def step_order(through: str) -> tuple[str, ...]:
    """Return the prefix of ``STEP_ORDER`` up to and including the column ``through``."""
    return STEP_ORDER[: STEP_ORDER.index(through) + 1]


def group_claim_steps(log: DataFrame, through: str) -> SkewAwareGroups:
    """Group log rows by claim in step order, keeping only the key and ``step_order(through)``.

    The pruned columns would only break ties between rows that are identical in the selected ones,
    so they do not need to be read or shuffled.
    """
    order = step_order(through)
    return SkewAwareGroups.of(log.select("claim_id", *order), "claim_id", order)


def sequence_claim_steps(log: DataFrame, through: str) -> SkewAwareGroups:
    """Return ``group_claim_steps`` with the sequencing columns used by ``fact_claim_status``."""
    return sequence_events(
        group_claim_steps(log, through).in_bounded_tasks(), "transition_ts"
    )


def fact_claim(claims: DataFrame, as_of: date | None = None) -> DataFrame:
    """Flag whether each claim row's report and loss dates are covered and its policy is active.

    ``is_current`` means that the policy has not ended before ``as_of``, which defaults to today.
    """
    policy_period = ("policy_start_date", "policy_end_date")
    return claims.select(
        *CLAIMS.columns,
        within_period("reported_date", *policy_period).alias(
            "report_date_within_policy"
        ),
        within_period("loss_date", *policy_period).alias("loss_date_within_policy"),
        active_as_of("policy_end_date", as_of).alias("is_current"),
    )


def fact_claim_status(log: DataFrame) -> DataFrame:
    """Add a step number, days since the previous step and a current-step flag to each log row.

    ``days_in_step`` is the time elapsed *before* the status was entered. All rows tied at a claim's
    latest timestamp are current. Rows with a null claim id are numbered as a single claim.
    """
    derived_cols = (
        "step_sequence",
        "prev_transition_ts",
        "days_in_step",
        "is_current_step",
    )
    return (
        sequence_claim_steps(log, through=STEP_ORDER[-1])
        .rows()
        .select(*LOG.columns, *derived_cols)
    )


def fact_claim_payout(payouts: DataFrame) -> DataFrame:
    """Number payment transactions chronologically within each claim reference."""
    return (
        SkewAwareGroups.of(
            payouts.select(PAYOUTS.columns), "claim_reference", PAYMENT_ORDER
        )
        .with_measures(payment_sequence=RowNumber())
        .rows()
        .select(*PAYOUTS.columns, F.col("payment_sequence").cast("int"))
    )
