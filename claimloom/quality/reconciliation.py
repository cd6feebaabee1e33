"""Reconciliation checks between claim records, the status log and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.columns import normalize_text, all_not_null
from claimloom.operators.groups import SkewAwareGroups
from claimloom.plans.claims import claims_with_totals
from claimloom.plans.facts import step_order
from claimloom.sources.feeds import Feeds

_STEP_COLUMNS = step_order(through="status_category")


def _pair_recorded_and_current_statuses(rows: DataFrame) -> DataFrame:
    """Match each claim's distinct recorded statuses against its distinct latest log steps."""
    claim_window = Window.partitionBy("claim_id")
    normalized_status = normalize_text(F.coalesce("claim_status", "status_category"))
    is_logged = F.max(all_not_null("status_category")).over(
        Window.partitionBy("claim_id", normalized_status)
    )
    last_step = F.max(F.struct(*_STEP_COLUMNS)).over(claim_window)
    return rows.distinct().withColumns(
        {"is_confirmed": is_logged, "log_category": last_step["status_category"]}
    )


def claim_status_reconciliation(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Find recorded statuses matching none of a claim's latest steps, ignoring case and spaces."""
    steps = log.where(all_not_null("transition_ts")).select("claim_id", *_STEP_COLUMNS)
    records = claims.select("claim_id", "claim_status")
    combined = steps.unionByName(records, allowMissingColumns=True).where(
        all_not_null("claim_id")
    )
    is_claim_record = F.isnull("transition_ts")
    finding = (
        F.when(F.isnull("log_ts"), "no_log")
        .when(F.isnull("claim_status"), "status_missing")
        .otherwise("differs")
    )
    return (
        SkewAwareGroups.of(combined, "claim_id")
        .with_totals(log_ts=F.max("transition_ts"))
        .where(is_claim_record | (F.col("transition_ts") == F.col("log_ts")))
        .reduce(_pair_recorded_and_current_statuses)
        .where(is_claim_record & ~F.col("is_confirmed"))
        .select(
            "claim_id",
            "claim_status",
            finding.alias("finding"),
            "log_category",
            "log_ts",
        )
    )


def settlement_payout_reconciliation(feeds: Feeds) -> DataFrame:
    """Find claims paid but not settled, or logged as paid or settled with no completed payout."""
    is_settled = F.col("reached_settled_flag").eqNullSafe(1)
    is_logged_paid = F.col("reached_payment_complete_flag").eqNullSafe(1)
    is_paid = F.col("has_completed_payout_flag").eqNullSafe(1)
    finding = (
        F.when(is_paid & ~is_settled, "paid_not_settled")
        .when(is_logged_paid & ~is_paid, "logged_paid_no_payout")
        .when(is_settled & ~is_paid, "settled_no_payout")
    )
    findings = claims_with_totals(feeds).select(
        "claim_id",
        "claim_reference",
        "insurance_vertical",
        finding.alias("finding"),
        F.col("reached_settled_flag_first_ts").alias("settled_ts"),
        F.coalesce("total_payout_attempts", F.lit(0)).alias("payout_attempts"),
        F.coalesce("total_payout_amount_usd", F.lit(0.0)).alias("paid_usd"),
    )
    return findings.where(all_not_null("finding"))
