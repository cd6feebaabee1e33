"""Payment-level analytics: attempts, failures, duplicates and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import max_when, sum_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between, utc_day
from claimloom.functions.money import is_finite
from claimloom.functions.statuses import is_completed, is_failed, is_settlement
from claimloom.operators.as_of import as_of_join
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import RowNumber, Lag
from claimloom.operators.skew import find_hot_keys, materialize_if_needed
from claimloom.operators.weighted import WEIGHT, Histogram
from claimloom.plans.claims import claims_with_totals, with_vertical
from claimloom.plans.facts import fact_claim_payout, step_order
from claimloom.sources.feeds import PAYOUTS, Feeds

_REFERENCE_COL = "claim_reference"
_DUPLICATE_WINDOW_DAYS = 7


def deduplicate_transactions(payouts: DataFrame) -> DataFrame:
    """Select the payout feed columns and drop exact duplicate rows."""
    return payouts.select(PAYOUTS.columns).distinct()


def payment_lifecycle(payouts: DataFrame) -> DataFrame:
    """Return one row per payment with its final status and deduplicated amount.

    ``attempt_no`` numbers each claim's payments in order of their first transaction.
    """
    keyed_payouts = payouts.where(all_not_null(_REFERENCE_COL, "payment_reference"))
    transaction = F.struct("transaction_ts", "payout_status", "payout_amount_usd")
    latest_completion = max_when(is_completed(), transaction)
    payments = (
        deduplicate_transactions(keyed_payouts)
        .groupBy(_REFERENCE_COL, "payment_reference")
        .agg(
            F.count("*").alias("status_rows"),
            F.count_if(is_failed()).alias("failed_rows"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
            F.max(transaction)["payout_status"].alias("final_status"),
            F.max(is_completed()).alias("is_completed"),
            latest_completion["transaction_ts"].alias("completed_ts"),
            latest_completion["payout_amount_usd"].alias("paid_usd"),
        )
    )
    hot_keys = find_hot_keys(keyed_payouts, _REFERENCE_COL)
    key_cols = payments.columns[:2]
    value_cols = payments.columns[2:]
    return (
        SkewAwareGroups.of(
            payments, _REFERENCE_COL, ["first_ts", "payment_reference"], hot_keys
        )
        .with_measures(attempt_no=RowNumber())
        .rows()
        .select(*key_cols, F.col("attempt_no").cast("int"), *value_cols)
    )


def duplicate_payouts(payouts: DataFrame) -> DataFrame:
    """Find payments that repeat the amount of another payment on the same claim within a week."""
    amount = F.col("payout_amount_usd")
    paid = payouts.where(
        is_completed()
        & all_not_null(_REFERENCE_COL, "payment_reference", "transaction_ts")
        & is_finite(amount)
        & (amount > 0)
    )
    payments = paid.groupBy(
        _REFERENCE_COL, "payment_reference", amount.alias("amount_usd")
    ).agg(F.min("transaction_ts").alias("paid_ts"))
    order_cols = ["amount_usd", "paid_ts", "payment_reference"]
    return (
        SkewAwareGroups.of(
            payments, _REFERENCE_COL, order_cols, find_hot_keys(paid, _REFERENCE_COL)
        )
        .with_measures(earlier=Lag(F.struct(*order_cols)))
        .rows()
        .where(F.col("earlier.amount_usd") == F.col("amount_usd"))
        .select(
            *payments.columns,
            F.col("earlier.payment_reference").alias("earlier_payment_reference"),
            days_between("earlier.paid_ts", "paid_ts").alias("gap_days"),
        )
        .where(F.col("gap_days") <= _DUPLICATE_WINDOW_DAYS)
    )


def failed_payment_recovery(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Measure how often and how soon a completed payment follows a failed one on the same claim."""
    has_outcome = all_not_null(_REFERENCE_COL, "transaction_ts") & (
        is_completed() | is_failed()
    )
    transactions = materialize_if_needed(
        deduplicate_transactions(payouts.where(has_outcome))
    )
    failures = transactions.where(~is_completed()).select(
        _REFERENCE_COL, "transaction_ts"
    )
    completions = transactions.where(is_completed()).select(
        _REFERENCE_COL, "transaction_ts", F.col("transaction_ts").alias("recovered_ts")
    )
    recovery_days = days_between("transaction_ts", "recovered_ts")
    monthly_claim_stats = (
        as_of_join(
            failures, completions, _REFERENCE_COL, "transaction_ts", forward=True
        )
        .groupBy(
            _REFERENCE_COL,
            F.trunc(utc_day("transaction_ts"), "month").alias("failure_month"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count(recovery_days).alias("recovered"),
            F.sum(recovery_days).alias("days"),
            F.max(recovery_days).alias("max_days"),
        )
    )
    return (
        with_vertical(monthly_claim_stats, claims, _REFERENCE_COL)
        .groupBy("insurance_vertical", "failure_month")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("recovered").alias("recovered"),
            F.count("*").alias("claims"),
            F.try_divide(F.sum("days"), F.sum("recovered")).alias(
                "avg_days_to_recover"
            ),
            F.max("max_days").alias("max_days_to_recover"),
        )
    )


def status_at_payout(log: DataFrame, payouts: DataFrame) -> DataFrame:
    """Join each payment transaction to its claim's workflow status as of the transaction time.

    ``paid_before_settled`` flags completed transactions with no prior settlement.
    """
    transactions = fact_claim_payout(payouts).select(
        _REFERENCE_COL, "payment_sequence", "transaction_ts", "payout_status"
    )
    statuses = log.select(
        _REFERENCE_COL,
        F.col("transition_ts").alias("transaction_ts"),
        F.struct(*step_order(through="status_label")).alias("status"),
        F.when(is_settlement(), True).alias("was_settled"),
    )
    return as_of_join(transactions, statuses, _REFERENCE_COL, "transaction_ts").select(
        *transactions.columns,
        F.col("status.transition_ts").alias("status_ts"),
        "status.status_category",
        "status.status_label",
        (is_completed() & F.isnull("was_settled")).alias("paid_before_settled"),
    )


def time_to_first_payout(feeds: Feeds) -> DataFrame:
    """Summarize days to first payout per vertical, measured from each of five milestones.

    ``paid_earlier`` counts claims that were paid before the milestone. Their negative lags
    are included in the statistics.
    """
    start_dates = {
        "reported": F.col("reported_date"),
        "claim_start": utc_day("first_transition_ts"),
        "approved": utc_day("reached_approve_flag_first_ts"),
        "settled": utc_day("reached_settled_flag_first_ts"),
        "first_attempt": utc_day("first_transaction_ts"),
    }
    first_payout_date = utc_day("first_payout_ts")
    lags = (
        claims_with_totals(feeds)
        .where(all_not_null("first_payout_ts"))
        .withColumns(
            {
                name: F.datediff(first_payout_date, start)
                for name, start in start_dates.items()
            }
        )
        .unpivot("insurance_vertical", list(start_dates), "start_point", "days")
        .where(all_not_null("days"))
    )
    lag_histogram = Histogram.of(lags, ["insurance_vertical", "start_point"], "days")
    return lag_histogram.grouped().agg(
        F.sum(WEIGHT).alias("claims"),
        sum_when(F.col("days") < 0, WEIGHT).alias("paid_earlier"),
        lag_histogram.mean().alias("avg_days"),
        lag_histogram.percentile(50).alias("median_days"),
        lag_histogram.percentile(90).alias("p90_days"),
    )
