"""Intake-time models for settlement probability, resolution time and payout amount.

Each model is trained on claims reported before ``split_day`` and scores those reported since.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import any_flag
from claimloom.functions.dates import days_between
from claimloom.functions.money import is_finite
from claimloom.functions.statuses import is_settlement, is_terminal
from claimloom.models.features import intake_features
from claimloom.models.training import (
    BinaryClassificationTask,
    LogLinearRegressionTask,
    PredictionTask,
    backtest,
    score,
)
from claimloom.plans.claims import merge_claim_records, with_payout_totals
from claimloom.workflow.histories import claim_lifetimes

SETTLEMENT = BinaryClassificationTask("settled", "settle_probability")
RESOLUTION_DAYS = LogLinearRegressionTask("actual_days", "predicted_days", offset=1.0)
PAYOUT_AMOUNT = LogLinearRegressionTask("actual_usd", "predicted_usd")

# Totals up to half a cent are payments and recoveries that net to zero.
_MIN_COST_USD = 0.005


def _backtest(
    labelled: DataFrame, task: PredictionTask, split_day: date, output_dir: str
) -> DataFrame:
    is_train = F.col("reported_date") < F.lit(split_day)
    return backtest(
        labelled, ["claim_id"], intake_features(), is_train, task, output_dir
    )


def settlement_model(
    claims: DataFrame, log: DataFrame, split_day: date, output_dir: str
) -> DataFrame:
    """Predict settlement probability. Only claims that reached a terminal status are labelled."""
    settled = F.when(F.max(is_terminal()), any_flag(is_settlement()))
    labels = log.groupBy("claim_id").agg(settled.alias(SETTLEMENT.label))
    labelled = merge_claim_records(claims).join(labels, "claim_id", "left")
    return _backtest(labelled, SETTLEMENT, split_day, output_dir)


def resolution_days_model(
    claims: DataFrame, log: DataFrame, split_day: date, output_dir: str
) -> DataFrame:
    """Predict the calendar days from a claim's first step to its first terminal step."""
    resolution_days = days_between("opened_ts", "resolved_ts")
    labels = claim_lifetimes(log).select(
        "claim_id", resolution_days.alias(RESOLUTION_DAYS.label)
    )
    labelled = merge_claim_records(claims).join(labels, "claim_id", "left")
    return _backtest(labelled, RESOLUTION_DAYS, split_day, output_dir)


def payout_amount_model(
    claims: DataFrame, payouts: DataFrame, split_day: date, output_dir: str
) -> DataFrame:
    """Predict a claim's total payout, given that it is paid. Zero-cost claims are unlabelled."""
    total_payout = F.col("total_payout_amount_usd")
    labelled = with_payout_totals(
        merge_claim_records(claims), claims, payouts
    ).withColumn(
        PAYOUT_AMOUNT.label,
        F.when(is_finite(total_payout) & (total_payout > _MIN_COST_USD), total_payout),
    )
    return _backtest(labelled, PAYOUT_AMOUNT, split_day, output_dir)


def score_new_claims(
    claims: DataFrame, task: PredictionTask, output_dir: str
) -> DataFrame:
    """Score new claims with the intake model previously saved under ``output_dir``."""
    scored = score(
        merge_claim_records(claims).withColumns(intake_features()),
        f"{output_dir}/model",
        task,
    )
    return scored.select("claim_id", task.prediction)
