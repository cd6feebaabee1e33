"""Audits of invalid and non-unique join keys, which silently drop or fan out claim master rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import sum_when, total, has_multiple_values
from claimloom.functions.columns import all_not_null
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import null_safe_join, salted_join
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.rollups import payout_totals
from claimloom.sources.feeds import Feeds

_VERTICAL = "insurance_vertical"


def _compare_key_counts(
    claims: DataFrame, child_df: DataFrame, key: str, attr: str
) -> DataFrame:
    """Count claim ``records``, child ``rows`` and child rows with an unmatched ``attr``, per key.

    The tables are unioned and aggregated instead of joined, so duplicate keys cannot fan out.
    """
    unioned = claims.select(key, attr, F.lit(True).alias("is_record")).union(
        child_df.select(key, attr, F.lit(False))
    )
    pair_counts = unioned.groupBy(key, attr).agg(
        F.count_if("is_record").alias("records"),
        F.count_if(~F.col("is_record")).alias("rows"),
    )
    return pair_counts.groupBy(key).agg(
        F.sum("records").alias("records"),
        F.sum("rows").alias("rows"),
        sum_when(all_not_null(attr) & (F.col("records") == 0), "rows").alias("strays"),
        (all_not_null(key) & (F.sum("records") > 0) & (F.sum("rows") > 0)).alias(
            "is_linked"
        ),
    )


def _check_struct(
    name: str, checked: str, is_failure: Column, failed: str | None = None
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        total(checked).alias("checked_rows"),
        sum_when(is_failure, failed or checked).alias("failed_rows"),
    )


def _summarize_checks(counts: DataFrame, *checks: Column) -> DataFrame:
    return counts.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _check_shared_keys(name: str, df: DataFrame, key: str, owner: str) -> DataFrame:
    counts = df.groupBy(key).agg(
        F.count("*").alias("rows"), has_multiple_values(owner).alias("is_shared")
    )
    return _summarize_checks(
        counts, _check_struct(name, "rows", all_not_null(key) & F.col("is_shared"))
    )


def key_integrity_audit(feeds: Feeds) -> DataFrame:
    """Count the rows that fail each of nine checks for null, duplicate, orphan or mismatched keys."""
    claims, log, payouts = feeds
    is_linked = F.col("is_linked")
    reports = [
        _summarize_checks(
            _compare_key_counts(claims, log, "claim_id", "claim_reference"),
            _check_struct("claim_id_null", "records", F.isnull("claim_id")),
            _check_struct(
                "claim_id_repeated",
                "records",
                all_not_null("claim_id") & (F.col("records") > 1),
            ),
            _check_struct("claim_without_log", "records", ~is_linked),
            _check_struct("log_without_claim", "rows", ~is_linked),
            _check_struct("log_reference_mismatch", "rows", is_linked, failed="strays"),
        ),
        _summarize_checks(
            _compare_key_counts(claims, payouts, "claim_reference", "quote_id"),
            _check_struct("payout_without_claim", "rows", ~is_linked),
            _check_struct("payout_quote_mismatch", "rows", is_linked, failed="strays"),
        ),
        _check_shared_keys(
            "reference_shared", claims, "claim_reference", owner="claim_id"
        ),
        _check_shared_keys(
            "payment_shared", payouts, "payment_reference", owner="claim_reference"
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_current_steps(steps: DataFrame) -> DataFrame:
    counts_by_ts = steps.groupBy("claim_id", "transition_ts").count()
    return counts_by_ts.groupBy("claim_id").agg(
        F.max_by("count", "transition_ts").alias("ties")
    )


def master_fanout_audit(feeds: Feeds) -> DataFrame:
    """Compare the master's row counts and payout totals with deduplicated values, per vertical.

    The master is not built: its row count is derived as claim records times tied latest steps.
    """
    claims, log, payouts = feeds
    steps = SkewAwareGroups.of(
        log.where(all_not_null("claim_id", "transition_ts")), "claim_id"
    )
    tied_claims = steps.reduce(_count_current_steps).where(F.col("ties") > 1)
    claim_keys = claims.select("claim_id", "claim_reference", _VERTICAL)
    records = materialize_if_needed(salted_join(claim_keys, tied_claims, "claim_id"))

    by_claim = (
        records.select(_VERTICAL, "claim_id", "ties")
        .distinct()
        .groupBy(_VERTICAL)
        .agg(
            F.count("claim_id").alias("distinct_claims"),
            F.count("ties").alias("tied_claims"),
        )
    )
    paid_amount = F.col("total_payout_amount_usd")
    by_reference = (
        records.groupBy(_VERTICAL, "claim_reference")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.coalesce("ties", F.lit(1))).alias("rows"),
        )
        .join(payout_totals(payouts), "claim_reference", "left")
        .groupBy(_VERTICAL)
        .agg(
            F.sum("records").alias("claim_rows"),
            F.sum("rows").alias("master_rows"),
            total(paid_amount * F.col("rows")).alias("master_payout_usd"),
            total(paid_amount).alias("once_payout_usd"),
        )
    )
    count_cols = ("claim_rows", "distinct_claims", "master_rows", "tied_claims")
    audit = null_safe_join(by_claim, by_reference, [_VERTICAL])
    return audit.select(_VERTICAL, *count_cols, "master_payout_usd", "once_payout_usd")
