"""Claim funnel: conversion rates and time to each milestone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between
from claimloom.plans.claims import build_vertical_lookup
from claimloom.plans.rollups import log_totals

# Funnel stages in order: (name, column that is positive once reached, first timestamp column).
_STAGES = (
    ("logged", "total_steps_count", "first_transition_ts"),
    ("approved", "reached_approved_flag", "reached_approve_flag_first_ts"),
    ("settled", "reached_settled_flag", "reached_settled_flag_first_ts"),
    (
        "payment_complete",
        "reached_payment_complete_flag",
        "reached_payment_complete_flag_first_ts",
    ),
)


def _claim_stages_array() -> Column:
    stages = []
    in_order = F.lit(True)
    prev_ts_col = "first_transition_ts"
    for stage_no, (name, reached_col, ts_col) in enumerate(_STAGES, start=1):
        in_order = (
            in_order & all_not_null(ts_col) & (F.col(ts_col) >= F.col(prev_ts_col))
        )
        prev_ts_col = ts_col
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(name).alias("stage"),
                (F.col(reached_col) > 0).alias("is_reached"),
                in_order.alias("is_in_order"),
                days_between("first_transition_ts", ts_col).alias("days"),
            )
        )
    return F.array(*stages)


def milestone_funnel(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Build each vertical's funnel from first log entry through approval, settlement and payment.

    ``conversion_pct`` counts only claims that reached the stage and all prior stages in order.
    """
    funnel = (
        build_vertical_lookup(claims, "claim_id")
        .join(log_totals(log), "claim_id", "left")
        .select("insurance_vertical", F.inline(_claim_stages_array()))
        .groupBy("insurance_vertical", "stage_no", "stage")
        .agg(
            F.count("*").alias("claims"),
            F.count_if("is_reached").alias("reached"),
            F.count_if("is_in_order").alias("reached_in_order"),
            F.avg("days").alias("avg_days_from_start"),
        )
    )
    stage_window = Window.partitionBy("insurance_vertical").orderBy("stage_no")
    prev_count = F.coalesce(F.lag("reached_in_order").over(stage_window), "claims")
    conversion = F.try_divide(F.col("reached_in_order") * 100, prev_count).alias(
        "conversion_pct"
    )
    return funnel.select(*funnel.columns[:-1], conversion, "avg_days_from_start")
