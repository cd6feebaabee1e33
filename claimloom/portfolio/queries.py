"""Entry points that run the portfolio reports on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import REPORTING_DATE
from claimloom.plans.progress import build_reporting_master
from claimloom.portfolio import activity, cube, friction, funnel, policies, trends
from claimloom.sources.storage import store, create_work_folder
from claimloom.sources.tables import (
    RAW_CLAIMS,
    RAW_LOG,
    read_claims_and_log,
    read_claims_and_payouts,
    read_feeds,
)


def kpi_drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for every combination of vertical, claim type and report month."""
    return cube.kpi_drilldown_cube(build_reporting_master(read_feeds(spark, data_dir)))


def milestone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates and elapsed time from first log entry to payment, per vertical."""
    return funnel.milestone_funnel(*read_claims_and_log(spark, data_dir))


def monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims opened and first resolved each month, with a year-over-year comparison."""
    return trends.monthly_throughput(*read_claims_and_log(spark, data_dir))


def resolution_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate the share of claims still unresolved by days since opening."""
    return trends.resolution_survival_curve(
        *read_claims_and_log(spark, data_dir), as_of
    )


def claim_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily claim volume per vertical, with surges flagged."""
    return trends.claim_volume_surges(RAW_CLAIMS.read(spark, data_dir))


def doc_friction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resolution time, settlement and payout by number of document requests."""
    return friction.doc_friction_impact(read_feeds(spark, data_dir))


def automation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes of claims with automatic, manual and mixed handling."""
    return friction.automation_effect(*read_claims_and_log(spark, data_dir))


def friction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of document and action requests on resolution time."""
    return friction.friction_regression(*read_claims_and_log(spark, data_dir))


def approx_active_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct claims per category and period."""
    sketches = activity.monthly_activity_sketches(RAW_LOG.read(spark, data_dir))
    path = f"{output_dir or create_work_folder(spark)}/activity_sketches"
    return activity.active_claims(store(sketches, path))


def policy_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with a summary of its policy's prior claims and payments."""
    return policies.policy_claim_history(*read_claims_and_payouts(spark, data_dir))
