"""Claim volume and resolution over time.

All window functions run on rows pre-aggregated per vertical and day or month, never on claims.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import (
    days_between,
    days_until,
    midnight,
    month_number,
    month_start,
    utc_day,
)
from claimloom.operators.periods import fill_periods
from claimloom.plans.claims import merge_claim_records, with_vertical
from claimloom.workflow.histories import (
    claim_lifetimes,
    last_logged_day,
    filter_timestamped_steps,
)

_VERTICAL = "insurance_vertical"

# A surge is a day with at least 5 claims and over 3 times the daily mean of the prior 28 days.
_SURGE_MIN_CLAIMS = 5
_SURGE_FACTOR = 3
_BASELINE_DAYS = 28


def monthly_throughput(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Count claims opened and first resolved per vertical and month, including empty months."""

    def build_event(ts: str, days_to_resolve: Column) -> Column:
        return F.struct(
            month_number(utc_day(ts)).alias("month"), days_to_resolve.alias("days")
        )

    opened_event = build_event("opened_ts", F.lit(None).cast("int"))
    resolved_event = build_event(
        "resolved_ts", days_between("opened_ts", "resolved_ts")
    )
    monthly_totals = (
        with_vertical(claim_lifetimes(log), claims)
        .select(_VERTICAL, F.inline(F.array(opened_event, resolved_event)))
        .where(all_not_null("month"))
        .groupBy(_VERTICAL, "month")
        .agg(
            F.count_if(F.isnull("days")).alias("opened"),
            F.count("days").alias("resolved"),
            F.sum("days").alias("days"),
        )
    )
    last_month = month_number(last_logged_day(filter_timestamped_steps(log)))
    month_window = Window.partitionBy(_VERTICAL).orderBy("month")
    return fill_periods(monthly_totals, [_VERTICAL], "month", last_month).select(
        _VERTICAL,
        month_start("month").alias("month_start"),
        "opened",
        "resolved",
        F.sum(F.col("opened") - F.col("resolved"))
        .over(month_window)
        .alias("unresolved_at_end"),
        F.try_divide("days", "resolved").alias("avg_days_to_resolve"),
        F.lag("opened", 12).over(month_window).alias("opened_year_before"),
    )


def resolution_survival_curve(
    claims: DataFrame, log: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier share of each vertical's claims still unresolved after n days.

    Claims that are open on ``as_of`` are right-censored at that date.
    """
    lifetimes = claim_lifetimes(log.where(F.col("transition_ts") < midnight(as_of)))
    duration = F.coalesce(
        days_between("opened_ts", "resolved_ts"), days_until("opened_ts", as_of)
    )
    duration_counts = (
        with_vertical(lifetimes, claims)
        .groupBy(_VERTICAL, duration.alias("duration_days"))
        .agg(
            F.count("resolved_ts").alias("resolved"),
            F.count_if(F.isnull("resolved_ts")).alias("censored"),
        )
    )
    window = Window.partitionBy(_VERTICAL)
    at_risk_window = window.orderBy(F.desc("duration_days"))
    at_risk = F.sum(F.col("resolved") + F.col("censored")).over(at_risk_window)
    survival_prob = 1 - F.col("resolved") / F.col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).select(
        _VERTICAL,
        "duration_days",
        "at_risk",
        "resolved",
        "censored",
        F.product(survival_prob)
        .over(window.orderBy("duration_days"))
        .alias("unresolved_share"),
    )


def claim_volume_surges(claims: DataFrame) -> DataFrame:
    """Count claims reported per vertical and day, flagging surges against the prior four weeks.

    No day is flagged until a full four weeks of history is available.
    """
    dated_claims = claims.where(all_not_null("claim_id", "reported_date"))
    first_day = dated_claims.agg(F.min("reported_date")).scalar()
    baseline_window = (
        Window.partitionBy(_VERTICAL)
        .orderBy(F.unix_date("reported_date"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    scaled_count = F.col("claims") * _BASELINE_DAYS
    prior_count = F.col("prior_28_claims")
    is_surge = (
        (F.col("claims") >= _SURGE_MIN_CLAIMS)
        & (scaled_count > prior_count * _SURGE_FACTOR)
        & (F.datediff("reported_date", first_day) >= _BASELINE_DAYS)
    )
    return (
        merge_claim_records(claims)
        .where(all_not_null("reported_date"))
        .groupBy(_VERTICAL, "reported_date")
        .agg(F.count("*").alias("claims"))
        .withColumn(
            "prior_28_claims",
            F.coalesce(F.sum("claims").over(baseline_window), F.lit(0)),
        )
        .withColumns(
            {
                "surge_ratio": F.try_divide(scaled_count, prior_count),
                "is_surge": is_surge,
            }
        )
    )
