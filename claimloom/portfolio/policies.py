"""Point-in-time policy history as of each claim's report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.finance.cashflow import filter_completed_payouts
from claimloom.functions.aggregates import max_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import day_number
from claimloom.functions.money import to_cents
from claimloom.operators.joins import with_group_values
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import merge_claim_records

_RECENT_DAYS = 365


def policy_claim_history(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """For each claim, summarize its policy's claims and payments before the report date.

    Both are pre-aggregated per policy and day, so window partitions hold at most one row per day,
    even for fleet policies.
    """
    reported_claims = materialize_if_needed(
        merge_claim_records(claims)
        .where(all_not_null("quote_id", "reported_date"))
        .select("claim_id", "quote_id", "reported_date")
        .withColumn("day", F.unix_date("reported_date").cast("bigint"))
    )
    payments = filter_completed_payouts(payouts).where(
        all_not_null("quote_id", "transaction_ts")
    )
    amount = to_cents("payout_amount_usd")
    daily_totals = (
        payments.select("quote_id", day_number("transaction_ts"), F.lit(0), amount)
        .union(reported_claims.select("quote_id", "day", F.lit(1), F.lit(0)))
        .toDF("quote_id", "day", "claims", "paid")
        .groupBy("quote_id", "day")
        .agg(F.sum("claims").alias("claims"), F.sum("paid").alias("paid"))
    )
    window = Window.partitionBy("quote_id").orderBy("day")
    n_claims = F.col("claims")
    lookback_window = window.rangeBetween(-_RECENT_DAYS, 0)
    prev_day = max_when(n_claims > 0, "day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = {
        "prior_claims": F.sum(n_claims).over(window) - n_claims,
        "prior_claims_365d": F.sum(n_claims).over(lookback_window) - n_claims,
        "days_since_previous": (F.col("day") - prev_day).cast("int"),
        "paid_before_usd": (F.sum("paid").over(window) - F.col("paid")).cast("double"),
    }
    history = daily_totals.withColumns(metrics).where(n_claims > 0)
    joined = with_group_values(reported_claims, history, ["quote_id", "day"])
    return joined.select("claim_id", "quote_id", "reported_date", *metrics)
