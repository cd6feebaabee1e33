"""Quality checks on claim records: invalid dates and potential duplicate claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import normalize_text, all_not_null
from claimloom.functions.statuses import in_categories
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lag
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import merge_claim_records

# Each rule names two date columns and is violated when the first is later than the second.
_DATE_ORDER_RULES = {
    "policy_reversed": ("policy_start_date", "policy_end_date"),
    "loss_after_report": ("loss_date", "reported_date"),
    "loss_before_cover": ("policy_start_date", "loss_date"),
    "loss_after_cover": ("loss_date", "policy_end_date"),
    "report_before_cover": ("policy_start_date", "reported_date"),
    "report_after_cover": ("reported_date", "policy_end_date"),
}
_DATES = ("reported_date", "loss_date", "policy_start_date", "policy_end_date")
_SAME_LOSS_WITHIN_DAYS = 3


def _rule_struct(name: str, days_off: Column, is_violated: Column) -> Column:
    return F.struct(
        F.lit(name).alias("rule_name"),
        days_off.alias("days_off"),
        is_violated.alias("is_broken"),
    )


def claim_date_exceptions(claims: DataFrame) -> DataFrame:
    """Return one row per claim record and violated date rule, with the discrepancy in days."""
    rules = [
        _rule_struct("date_missing", F.lit(None).cast("int"), ~all_not_null(*_DATES))
    ]
    for name, (start_col, end_col) in _DATE_ORDER_RULES.items():
        days_off = F.datediff(start_col, end_col)
        rules.append(_rule_struct(name, days_off, days_off > 0))
    rule_results = claims.select(
        "claim_id", "claim_reference", "insurance_vertical", F.inline(F.array(*rules))
    )
    return rule_results.where("is_broken").drop("is_broken")


def duplicate_claim_candidates(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Find claims with a loss within three days of a prior one of the same policy and claim type.

    Each claim is compared only with its predecessor, avoiding an all-pairs join on fleet policies.
    ``marked_duplicate`` indicates whether handlers logged either claim as a duplicate.
    """
    marked_duplicates = (
        log.where(in_categories("status_category", "duplicate complaint"))
        .select("claim_id", F.lit(True).alias("is_marked"))
        .distinct()
    )
    losses = (
        merge_claim_records(claims)
        .where(all_not_null("quote_id", "claim_type_category", "loss_date"))
        .withColumn("kind", normalize_text("claim_type_category"))
        .select("claim_id", "quote_id", "kind", "loss_date", "reported_date")
        .join(marked_duplicates, "claim_id", "left")
    )
    gap_days = F.datediff("loss_date", "earlier.loss_date")
    return (
        SkewAwareGroups.of(
            materialize_if_needed(losses),
            "quote_id",
            ["kind", "loss_date", "reported_date", "claim_id"],
        )
        .with_measures(
            earlier=Lag(F.struct("claim_id", "kind", "loss_date", "is_marked"))
        )
        .rows()
        .where(
            (F.col("earlier.kind") == F.col("kind"))
            & (gap_days <= _SAME_LOSS_WITHIN_DAYS)
        )
        .select(
            "claim_id",
            F.col("earlier.claim_id").alias("earlier_claim_id"),
            "quote_id",
            gap_days.alias("loss_gap_days"),
            F.coalesce("is_marked", "earlier.is_marked", F.lit(False)).alias(
                "marked_duplicate"
            ),
        )
    )
