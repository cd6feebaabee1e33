"""Forecast daily claim volume for staffing.

A Poisson regression on the daily totals fits trend, annual seasonality and day-of-week effects. The
total is split by each vertical's share of last year's claims, which is more stable than fitting one
model per vertical.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import sum_when, has_multiple_values
from claimloom.operators.joins import null_safe_join
from claimloom.plans.claims import merge_claim_records
from claimloom.sources.storage import materialize, store

_VERTICAL_COL = "insurance_vertical"
_DAYS_PER_YEAR = 365
# Two years cover two seasonal cycles and are recent enough to assume a constant growth rate.
_HISTORY_DAYS = 2 * _DAYS_PER_YEAR
# Keeps the coefficients finite when the history is too short to separate trend from seasonality.
_PENALTY = 0.01


def claim_intake_forecast(
    claims: DataFrame, cutoff: date, output_dir: str, horizon_days: int = 92
) -> DataFrame:
    """Train before ``cutoff``; return daily actual and predicted claims per vertical from then on.

    Writes the mean squared error of the daily totals to ``<output_dir>/quality``, along with that
    of a baseline that predicts last year's daily mean.
    """
    day_offset = F.col("day")
    daily_counts = materialize(
        merge_claim_records(claims)
        .groupBy(_VERTICAL_COL, F.datediff("reported_date", F.lit(cutoff)).alias("day"))
        .count()
    )
    train_counts = daily_counts.where(day_offset < 0)
    verticals = train_counts.groupBy(_VERTICAL_COL).agg(
        sum_when(day_offset >= -_DAYS_PER_YEAR, "count").alias("recent")
    )
    last_year_total = verticals.agg(F.sum("recent")).first()[0] or 0
    prediction = (
        _forecast_daily_total(train_counts, cutoff) * F.col("recent") / last_year_total
        if last_year_total
        else F.lit(0.0)
    )
    date_spine = verticals.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    forecast = materialize(
        null_safe_join(date_spine, daily_counts, [_VERTICAL_COL, "day"], "left").select(
            _VERTICAL_COL,
            F.date_add(F.lit(cutoff), day_offset).alias("forecast_date"),
            F.coalesce("count", F.lit(0)).alias("actual_claims"),
            prediction.alias("predicted_claims"),
        )
    )
    store(
        _evaluate_forecast(forecast, last_year_total / _DAYS_PER_YEAR),
        f"{output_dir}/quality",
    )
    return forecast


def _calendar_features(cutoff: date) -> list[Column]:
    """Build trend, seasonality and weekday features from ``day``, the offset from the cutoff."""
    years = F.col("day") / 365.25
    weekday = F.pmod(F.col("day") + cutoff.weekday(), 7)
    fourier_terms = [F.sin(2 * math.pi * years), F.cos(2 * math.pi * years)]
    return [
        years,
        *fourier_terms,
        *((weekday == i).cast("double") for i in range(1, 7)),
    ]


def _forecast_daily_total(train_counts: DataFrame, cutoff: date) -> Column:
    """Fit the model and return an expression for the predicted total claims on ``day``."""
    history = train_counts.where(F.col("day") >= -_HISTORY_DAYS).select("day", "count")
    first_day = history.agg(F.min("day")).first()[0]
    zero_counts = train_counts.sparkSession.range(first_day, 0, numPartitions=1).select(
        "id", F.lit(0)
    )
    daily_totals = (
        history.union(zero_counts).groupBy("day").agg(F.sum("count").alias("label"))
    )
    # Trend and seasonality cannot be estimated from less than a year of history.
    features = _calendar_features(cutoff)[0 if first_day <= -_DAYS_PER_YEAR else 3 :]
    train_df = materialize(
        daily_totals.withColumn("features", array_to_vector(F.array(*features)))
    )
    if not train_df.agg(has_multiple_values("label")).first()[0]:
        return F.lit(float(train_df.first().label))
    model = GeneralizedLinearRegression(family="poisson", regParam=_PENALTY).fit(
        train_df
    )
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    return F.exp(sum(terms, F.lit(model.intercept)))


def _evaluate_forecast(forecast: DataFrame, baseline_mean: float) -> DataFrame:
    daily_totals = forecast.groupBy("forecast_date").sum(
        "actual_claims", "predicted_claims"
    )
    actual = F.col("actual")
    return daily_totals.toDF("day", "actual", "predicted").agg(
        F.sum(actual).alias("actual_claims"),
        F.sum("predicted").alias("predicted_claims"),
        F.avg((actual - F.col("predicted")) ** 2).alias("squared_error"),
        F.avg((actual - baseline_mean) ** 2).alias("baseline_squared_error"),
    )
