"""Queries that build the claim model from the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import REPORTING_DATE
from claimloom.functions.statuses import is_completed
from claimloom.plans import facts, rollups
from claimloom.plans.progress import (
    aggregate_claim_progress,
    build_reporting_master,
    build_weighted_master,
)
from claimloom.sources.tables import (
    RAW_CLAIMS,
    RAW_LOG,
    RAW_PAYOUTS,
    read_claims_and_log,
    read_feeds,
)


def fact_claim(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return claim attributes with policy coverage and active-policy flags."""
    return facts.fact_claim(RAW_CLAIMS.read(spark, data_dir), as_of)


def fact_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status log with step numbers, days between steps and current-step flags."""
    return facts.fact_claim_status(RAW_LOG.read(spark, data_dir))


def fact_claim_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment transactions, numbered within each claim reference."""
    return facts.fact_claim_payout(RAW_PAYOUTS.read(spark, data_dir))


def agg_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workflow metrics per claim."""
    return rollups.agg_logs(RAW_LOG.read(spark, data_dir))


def agg_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment metrics per claim reference."""
    return rollups.agg_payout(RAW_PAYOUTS.read(spark, data_dir))
