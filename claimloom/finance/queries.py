"""Finance queries over the tables in a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimloom.finance import cashflow, payments, reserving
from claimloom.functions.dates import REPORTING_DATE
from claimloom.sources.tables import (
    RAW_CLAIMS,
    RAW_LOG,
    RAW_PAYOUTS,
    read_claims_and_payouts,
    read_feeds,
)


def payment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment with its attempt number and deduplicated amount."""
    return payments.payment_lifecycle(RAW_PAYOUTS.read(spark, data_dir))


def duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated payments of the same amount on a claim within a week."""
    return payments.duplicate_payouts(RAW_PAYOUTS.read(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery counts and times for failed payments per vertical and month."""
    return payments.failed_payment_recovery(*read_claims_and_payouts(spark, data_dir))


def status_at_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment transaction to its claim's status as of the transaction time."""
    log = RAW_LOG.read(spark, data_dir)
    payouts = RAW_PAYOUTS.read(spark, data_dir)
    return payments.status_at_payout(log, payouts)


def time_to_first_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to first payout, measured from each of five milestones."""
    return payments.time_to_first_payout(read_feeds(spark, data_dir))


def daily_payout_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payouts per vertical, with trailing 30-day and year-to-date totals."""
    return cashflow.daily_payout_cashflow(*read_claims_and_payouts(spark, data_dir))


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of completed payment amounts per vertical and year."""
    return cashflow.approx_payout_quantiles(*read_claims_and_payouts(spark, data_dir))


def largest_paid_claims(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top claims by amount paid in each vertical."""
    return cashflow.largest_paid_claims(
        *read_claims_and_payouts(spark, data_dir), limit
    )


def paid_development_triangle(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Sum payouts by loss quarter and development quarter, valued on the day before ``as_of``."""
    claims, payouts = read_claims_and_payouts(spark, data_dir)
    return reserving.paid_development_triangle(
        claims, payouts, as_of - timedelta(days=1)
    )


def chain_ladder_reserves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project ultimate loss and reserve per loss quarter, valued on the day before ``as_of``."""
    claims, payouts = read_claims_and_payouts(spark, data_dir)
    return reserving.chain_ladder_reserves(claims, payouts, as_of - timedelta(days=1))


def reserve_runoff(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the one-year reserve runoff per loss quarter."""
    claims, payouts = read_claims_and_payouts(spark, data_dir)
    return reserving.reserve_runoff(claims, payouts, as_of - timedelta(days=1))


def unreported_claims_estimate(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim counts per loss quarter."""
    claims = RAW_CLAIMS.read(spark, data_dir)
    return reserving.unreported_claims_estimate(claims, as_of - timedelta(days=1))
