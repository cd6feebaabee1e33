"""Payout analytics: daily cash flow, payment size quantiles and large losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.finance.payments import deduplicate_transactions
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import day_number, utc_day
from claimloom.functions.money import is_finite, to_cents
from claimloom.functions.statuses import is_completed
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import null_safe_join, salted_join
from claimloom.operators.periods import fill_periods
from claimloom.operators.ranking import top_per_group
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import build_vertical_lookup, with_vertical

_REFERENCE_COL = "claim_reference"
_VERTICAL_COL = "insurance_vertical"
_AMOUNT_COL = "payout_amount_usd"

_TRAILING_DAYS = 30
_QUANTILE_PERCENTS = (50, 90, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def filter_completed_payouts(payouts: DataFrame) -> DataFrame:
    """Return completed transactions with a finite amount. Negative amounts are recoveries."""
    return payouts.where(is_completed() & is_finite(_AMOUNT_COL))


def _aggregate_daily_totals(paid: DataFrame) -> DataFrame:
    return (
        deduplicate_transactions(paid)
        .groupBy(_REFERENCE_COL, day_number("transaction_ts").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum(to_cents(_AMOUNT_COL)).alias("paid"),
        )
    )


def daily_payout_cashflow(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute payouts per vertical for every day, with trailing 30-day and year-to-date totals.

    Transactions are deduplicated, and sums are exact to the cent.
    """
    paid = filter_completed_payouts(payouts).where(all_not_null("transaction_ts"))
    daily_totals = (
        with_vertical(
            SkewAwareGroups.of(paid, _REFERENCE_COL).reduce(_aggregate_daily_totals),
            claims,
            _REFERENCE_COL,
        )
        .groupBy(_VERTICAL_COL, "day")
        .agg(F.sum("transactions").alias("transactions"), F.sum("paid").alias("paid"))
    )
    last_day = paid.agg(day_number(F.max("transaction_ts"))).scalar()
    payout_date = F.date_from_unix_date("day")
    trailing_window = (
        Window.partitionBy(_VERTICAL_COL)
        .orderBy("day")
        .rowsBetween(1 - _TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy(_VERTICAL_COL, F.year(payout_date)).orderBy("day")
    return fill_periods(daily_totals, [_VERTICAL_COL], "day", last_day).select(
        _VERTICAL_COL,
        payout_date.alias("payout_date"),
        "transactions",
        F.col("paid").cast("double").alias("paid_usd"),
        F.sum("paid").over(trailing_window).cast("double").alias("paid_30d_usd"),
        F.sum("paid").over(ytd_window).cast("double").alias("paid_ytd_usd"),
    )


def approx_payout_quantiles(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute approximate payout quantiles and the exact min and max per vertical and year."""
    paid = filter_completed_payouts(payouts).where(
        all_not_null("transaction_ts") & (F.col(_AMOUNT_COL) > 0)
    )
    probabilities = [percent / 100 for percent in _QUANTILE_PERCENTS]
    quantiles = F.percentile_approx(_AMOUNT_COL, probabilities, _QUANTILE_ACCURACY)
    return (
        salted_join(paid, build_vertical_lookup(claims, _REFERENCE_COL), _REFERENCE_COL)
        .groupBy(_VERTICAL_COL, F.year(utc_day("transaction_ts")).alias("payout_year"))
        .agg(
            F.count("*").alias("transactions"),
            F.min(_AMOUNT_COL).alias("min_usd"),
            *(
                quantiles[i].alias(f"p{p}_usd")
                for i, p in enumerate(_QUANTILE_PERCENTS)
            ),
            F.max(_AMOUNT_COL).alias("max_usd"),
        )
    )


def largest_paid_claims(claims: DataFrame, payouts: DataFrame, limit: int) -> DataFrame:
    """Return each vertical's top claim references by amount paid, with their share of its total."""
    claim_totals = (
        filter_completed_payouts(payouts)
        .where(all_not_null(_REFERENCE_COL))
        .groupBy(_REFERENCE_COL)
        .agg(F.sum(to_cents(_AMOUNT_COL)).alias("paid"))
        .where(F.col("paid") > 0)
    )
    losses = materialize_if_needed(with_vertical(claim_totals, claims, _REFERENCE_COL))
    top_losses = top_per_group(
        losses, _VERTICAL_COL, [F.desc("paid"), _REFERENCE_COL], limit, "loss_rank"
    )
    vertical_totals = losses.groupBy(_VERTICAL_COL).agg(
        F.sum("paid").cast("double").alias("vertical_paid")
    )

    cumulative_paid = F.sum("paid").over(
        Window.partitionBy(_VERTICAL_COL).orderBy("loss_rank")
    )
    return null_safe_join(
        top_losses.withColumn("so_far", cumulative_paid),
        vertical_totals,
        [_VERTICAL_COL],
    ).select(
        _VERTICAL_COL,
        "loss_rank",
        _REFERENCE_COL,
        F.col("paid").cast("double").alias("paid_usd"),
        (F.col("paid") * 100 / F.col("vertical_paid")).alias("share_pct"),
        (F.col("so_far") * 100 / F.col("vertical_paid")).alias("cumulative_share_pct"),
    )
