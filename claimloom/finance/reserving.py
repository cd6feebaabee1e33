"""Loss development and reserving using the volume-weighted chain ladder method.

Payments or claims are first aggregated by vertical, loss quarter and development quarter.
Later steps use only these triangle cells, whose count is bounded by the date range. The valuation
quarter is treated as complete, so projections are best run at quarter end.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.finance.cashflow import filter_completed_payouts
from claimloom.functions.aggregates import min_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import midnight, quarter_number, utc_day
from claimloom.functions.money import to_cents
from claimloom.operators.joins import null_safe_join
from claimloom.operators.periods import fill_periods
from claimloom.plans.claims import known_loss_date, merge_claim_records

_REFERENCE_COL = "claim_reference"
_VERTICAL_COL = "insurance_vertical"
_ORIGIN_KEYS = [_VERTICAL_COL, "loss_quarter"]


def _development_age(valuation_date: date) -> Column:
    return quarter_number(F.lit(valuation_date)) - quarter_number("loss_quarter")


def _build_triangle(
    events: DataFrame, amount: Column, valuation_date: date
) -> DataFrame:
    """Compute each cell's ``amount`` and ``cumulative`` total. Events must have a ``quarter``."""
    cells = (
        events.withColumn(
            "dev_quarter", F.col("quarter") - quarter_number("loss_quarter")
        )
        .where(F.col("dev_quarter") >= 0)
        .groupBy(*_ORIGIN_KEYS, "dev_quarter")
        .agg(F.sum(amount).alias("amount"))
    )
    cumulative_window = Window.partitionBy(_ORIGIN_KEYS).orderBy("dev_quarter")
    filled_cells = fill_periods(
        cells,
        _ORIGIN_KEYS,
        "dev_quarter",
        _development_age(valuation_date),
        first=F.lit(0),
    )
    return filled_cells.withColumn(
        "cumulative", F.sum("amount").over(cumulative_window)
    )


def _build_paid_triangle(
    claims: DataFrame, payouts: DataFrame, valuation_date: date
) -> DataFrame:
    """Build the paid loss triangle, with amounts exact to the cent."""
    losses = claims.groupBy(_REFERENCE_COL).agg(
        F.min(_VERTICAL_COL).alias(_VERTICAL_COL),
        F.trunc(F.min(known_loss_date()), "quarter").alias("loss_quarter"),
    )
    quarterly_payouts = (
        filter_completed_payouts(payouts)
        .where(F.col("transaction_ts") < midnight(valuation_date + timedelta(days=1)))
        .groupBy(
            _REFERENCE_COL, quarter_number(utc_day("transaction_ts")).alias("quarter")
        )
        .agg(F.sum(to_cents("payout_amount_usd")).alias("paid"))
    )
    return _build_triangle(
        quarterly_payouts.join(losses, _REFERENCE_COL), F.col("paid"), valuation_date
    )


def _project_ultimates(triangle: DataFrame) -> DataFrame:
    """Compute ``to_date``, ``ultimate`` and outstanding (``to_come``) amounts per loss quarter."""
    next_cumulative = F.lead("cumulative").over(
        Window.partitionBy(_ORIGIN_KEYS).orderBy("dev_quarter")
    )
    has_next_quarter = all_not_null("following")
    denominator = F.sum(F.when(has_next_quarter, F.col("cumulative")))
    link_ratio = F.when(
        denominator > 0, F.sum("following").cast("double") / denominator.cast("double")
    )
    # All loss quarters share a valuation date, so the latest diagonal has at most one cell per age.
    factors_by_age = (
        triangle.withColumn("following", next_cumulative)
        .groupBy(_VERTICAL_COL, F.col("dev_quarter").alias("latest_dev_quarter"))
        .agg(
            link_ratio.otherwise(1.0).alias("factor"),
            min_when(~has_next_quarter, "loss_quarter").alias("loss_quarter"),
            min_when(~has_next_quarter, "cumulative").cast("double").alias("to_date"),
        )
    )
    remaining_ages_window = Window.partitionBy(_VERTICAL_COL).orderBy(
        F.desc("latest_dev_quarter")
    )
    ultimate = F.col("to_date") * F.col("factor_to_ultimate")
    return (
        factors_by_age.withColumn(
            "factor_to_ultimate", F.product("factor").over(remaining_ages_window)
        )
        .where(all_not_null("loss_quarter"))
        .withColumns({"ultimate": ultimate, "to_come": ultimate - F.col("to_date")})
    )


def paid_development_triangle(
    claims: DataFrame, payouts: DataFrame, valuation_date: date
) -> DataFrame:
    """Build the quarterly triangle of incremental and cumulative paid losses per vertical."""
    return _build_paid_triangle(claims, payouts, valuation_date).select(
        *_ORIGIN_KEYS,
        "dev_quarter",
        F.col("amount").cast("double").alias("paid_usd"),
        F.col("cumulative").cast("double").alias("cumulative_usd"),
    )


def chain_ladder_reserves(
    claims: DataFrame, payouts: DataFrame, valuation_date: date
) -> DataFrame:
    """Project the ultimate loss and outstanding reserve for each loss quarter.

    No tail factor is applied, so each vertical's oldest loss quarter is treated as fully developed.
    """
    return _project_ultimates(
        _build_paid_triangle(claims, payouts, valuation_date)
    ).selectExpr(
        *_ORIGIN_KEYS,
        "latest_dev_quarter",
        "to_date AS paid_to_date_usd",
        "factor_to_ultimate",
        "ultimate AS ultimate_usd",
        "to_come AS reserve_usd",
    )


def reserve_runoff(
    claims: DataFrame,
    payouts: DataFrame,
    valuation_date: date,
    lookback_quarters: int = 4,
) -> DataFrame:
    """Compare reserves at a prior valuation with subsequent payments plus current reserves.

    ``surplus_usd`` is positive if the prior reserves were too high and negative if too low. Prior
    reserves use only payments whose ``received_at`` is on or before the prior valuation date.
    """
    next_quarter = 4 * valuation_date.year + (valuation_date.month + 2) // 3
    year, quarter = divmod(next_quarter - lookback_quarters, 4)
    cutoff = date(year, 3 * quarter + 1, 1)
    prior_payouts = payouts.where(F.col("received_at") < midnight(cutoff))
    prior_triangle = _build_paid_triangle(
        claims, prior_payouts, cutoff - timedelta(days=1)
    )
    current_triangle = _build_paid_triangle(claims, payouts, valuation_date)
    prior_projection = _project_ultimates(prior_triangle).selectExpr(
        *_ORIGIN_KEYS,
        "to_date AS paid_then",
        "to_come AS reserve_then_usd",
        "ultimate AS ultimate_then",
    )
    return null_safe_join(
        prior_projection, _project_ultimates(current_triangle), _ORIGIN_KEYS
    ).selectExpr(
        *_ORIGIN_KEYS,
        "reserve_then_usd",
        "to_date - paid_then AS paid_since_usd",
        "to_come AS reserve_now_usd",
        "ultimate_then - ultimate AS surplus_usd",
    )


def unreported_claims_estimate(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim counts per vertical and loss quarter.

    Applies the chain ladder method to claim counts by report quarter.
    """
    reported_claims = (
        merge_claim_records(claims.withColumn("loss_date", known_loss_date()))
        .where(F.col("reported_date") <= F.lit(valuation_date))
        .withColumn("loss_quarter", F.trunc("loss_date", "quarter"))
        .withColumn("quarter", quarter_number("reported_date"))
    )
    return _project_ultimates(
        _build_triangle(reported_claims, F.lit(1), valuation_date)
    ).selectExpr(
        *_ORIGIN_KEYS,
        "bigint(to_date) AS reported_claims",
        "factor_to_ultimate",
        "to_come AS unreported_claims",
    )
