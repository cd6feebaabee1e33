"""Entry points that run the models on the tables in a data directory.

Without an ``output_dir``, models are saved to a temporary directory for the application's lifetime.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import REPORTING_DATE
from claimloom.models import (
    anomalies,
    intake,
    intake_forecast,
    root_causes,
    segments,
    stall_risk,
)
from claimloom.sources.storage import create_work_folder
from claimloom.sources.tables import (
    FRAUD_REVIEWS,
    RAW_CLAIMS,
    RAW_LOG,
    ROUTING,
    read_claims_and_log,
    read_claims_and_payouts,
    read_feeds,
)

# Train/test split: models are trained on data before this date and scored and evaluated on the rest.
SPLIT_DAY = date(2024, 1, 1)
FORECAST_START = date(2024, 10, 1)


def settlement_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_day: date = SPLIT_DAY,
) -> DataFrame:
    """Predict the settlement probability of each claim in the test period, for triage."""
    model_dir = f"{output_dir or create_work_folder(spark)}/settlement_model"
    return intake.settlement_model(
        *read_claims_and_log(spark, data_dir), split_day, model_dir
    )


def resolution_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_day: date = SPLIT_DAY,
) -> DataFrame:
    """Predict the days to resolution of each claim in the test period."""
    model_dir = f"{output_dir or create_work_folder(spark)}/resolution_days_model"
    return intake.resolution_days_model(
        *read_claims_and_log(spark, data_dir), split_day, model_dir
    )


def payout_amount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_day: date = SPLIT_DAY,
) -> DataFrame:
    """Predict the payout of each claim in the test period if it is paid, as an initial reserve."""
    model_dir = f"{output_dir or create_work_folder(spark)}/payout_amount_model"
    return intake.payout_amount_model(
        *read_claims_and_payouts(spark, data_dir), split_day, model_dir
    )


def stall_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_day: date = SPLIT_DAY,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Predict the probability that each open step in the test period lasts more than 14 days."""
    model_dir = f"{output_dir or create_work_folder(spark)}/stall_risk_model"
    claims, log = read_claims_and_log(spark, data_dir)
    return stall_risk.stall_risk_model(claims, log, split_day, as_of, model_dir)


def claim_handling_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each claim a handling segment, from 1 (fast, low effort) to 5 (slow, high effort)."""
    model_dir = f"{output_dir or create_work_folder(spark)}/handling_segments"
    return segments.claim_handling_segments(RAW_LOG.read(spark, data_dir), model_dir)


def bottleneck_root_causes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find the combinations of attributes and early steps that best explain stuck claims."""
    return root_causes.bottleneck_root_causes(
        *read_claims_and_log(spark, data_dir), as_of
    )


def suspicious_claim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by anomaly score, with the reasons for each score."""
    return anomalies.suspicious_claim_scores(read_feeds(spark, data_dir))


def routing_root_causes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find root causes of stuck claims, including channel, team and assessor as candidates."""
    claims, log = read_claims_and_log(spark, data_dir)
    routing = ROUTING.read(spark, data_dir)
    return root_causes.bottleneck_root_causes(claims, log, as_of, routing=routing)


def fraud_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed fraud rate for each decile of the anomaly ranking."""
    reviews = FRAUD_REVIEWS.read(spark, data_dir)
    return anomalies.fraud_review_yield(
        suspicious_claim_scores(spark, data_dir), reviews
    )


def claim_intake_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_START,
) -> DataFrame:
    """Forecast daily claim volume per vertical for one quarter."""
    report_dir = f"{output_dir or create_work_folder(spark)}/claim_intake_forecast"
    return intake_forecast.claim_intake_forecast(
        RAW_CLAIMS.read(spark, data_dir), cutoff, report_dir
    )
