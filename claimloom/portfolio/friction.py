"""Impact of document requests, action requests and manual handling on claim outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.aggregates import (
    max_when,
    rate_pct,
    any_flag,
    total,
    has_multiple_values,
)
from claimloom.functions.columns import normalize_text, all_not_null
from claimloom.functions.dates import days_between
from claimloom.functions.statuses import is_settlement
from claimloom.operators.weighted import WEIGHT, Histogram
from claimloom.plans.claims import deduplicate_claims, with_payout_totals, with_vertical
from claimloom.plans.rollups import log_totals
from claimloom.sources.feeds import Feeds

_VERTICAL = "insurance_vertical"
_TOP_DOCUMENT_BAND = 3

# A regression is reported only if the sample is large enough and the predictors are not collinear.
_MIN_REGRESSION_CLAIMS = 30
_MAX_SQUARED_CORRELATION = 0.9999


def doc_friction_impact(feeds: Feeds) -> DataFrame:
    """Summarize resolution time, settlement and payout by vertical and document request band.

    Claims are deduplicated to their greatest record and banded by 0, 1, 2 or 3+ requests.
    ``extra_median_days`` compares each band with the vertical's zero-request baseline.
    """
    log_metrics = log_totals(feeds.log).where(all_not_null("first_transition_ts"))
    claims = deduplicate_claims(feeds.claims).join(log_metrics, "claim_id")
    request_count = F.col("cnt_doc_missing_status")
    band = F.when(request_count < _TOP_DOCUMENT_BAND, request_count.cast("string"))
    duration_counts = (
        with_payout_totals(claims, feeds.claims, feeds.payouts)
        .groupBy(
            _VERTICAL,
            band.otherwise(f"{_TOP_DOCUMENT_BAND}+").alias("doc_band"),
            days_between("first_transition_ts", "last_transition_ts").alias("days"),
        )
        .agg(
            F.count("*").alias(WEIGHT),
            F.sum("reached_settled_flag").alias("settled"),
            total("total_payout_amount_usd").alias("paid_usd"),
        )
    )
    histogram = Histogram(duration_counts, [_VERTICAL, "doc_band"], "days")
    band_metrics = histogram.grouped().agg(
        F.sum(WEIGHT).alias("claims"),
        histogram.mean().alias("avg_resolution_days"),
        histogram.percentile(50).alias("median_resolution_days"),
        histogram.percentile(90).alias("p90_resolution_days"),
        F.sum("settled").alias("settled"),
        F.sum("paid_usd").alias("paid_usd"),
    )
    median = F.col("median_resolution_days")
    baseline_median = max_when(F.col("doc_band") == "0", median).over(
        Window.partitionBy(_VERTICAL)
    )
    return band_metrics.withColumns(
        {
            "extra_median_days": median - baseline_median,
            "settled_rate_pct": F.col("settled") * 100 / F.col("claims"),
            "avg_payout_usd": F.col("paid_usd") / F.col("claims"),
        }
    ).drop("settled", "paid_usd")


def automation_effect(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Compare resolution time and settlement of automatic, manual and mixed claims per vertical."""
    transition_type = normalize_text("TransitionType")
    per_claim = (
        log.where(all_not_null("claim_id"))
        .groupBy("claim_id")
        .agg(
            F.count_if(transition_type == "auto").alias("automatic_steps"),
            F.count_if(transition_type == "manual").alias("manual_steps"),
            days_between(F.min("transition_ts"), F.max("transition_ts")).alias("days"),
            any_flag(is_settlement()).alias("settled"),
        )
    )
    has_automatic = F.col("automatic_steps") > 0
    has_manual = F.col("manual_steps") > 0
    handling = (
        F.when(has_automatic & has_manual, "mixed")
        .when(has_automatic, "automatic")
        .when(has_manual, "manual")
        .otherwise("unknown")
    )
    vertical_claim_count = F.sum(F.count("*")).over(Window.partitionBy(_VERTICAL))
    return (
        with_vertical(per_claim, claims)
        .groupBy(_VERTICAL, handling.alias("handling"))
        .agg(
            F.count("*").alias("claims"),
            (F.count("*") * 100 / vertical_claim_count).alias("share_pct"),
            F.avg("manual_steps").alias("avg_manual_steps"),
            F.avg("days").alias("avg_resolution_days"),
            rate_pct("settled").alias("settled_rate_pct"),
        )
    )


def friction_regression(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Regress resolution time on document and action request counts for each vertical.

    Fits ordinary least squares of ln(1 + days) on ln(1 + each count), solved from the covariances
    in a single aggregation. Estimates are null for small samples, constant variables or
    collinear predictors.
    """
    observations = (
        log_totals(log)
        .where(all_not_null("first_transition_ts"))
        .select(
            "claim_id",
            F.log1p(days_between("first_transition_ts", "last_transition_ts")).alias(
                "days"
            ),
            F.log1p("cnt_doc_missing_status").alias("docs"),
            F.log1p("cnt_action_required_status").alias("actions"),
        )
    )
    var_docs = F.var_pop("docs")
    var_actions = F.var_pop("actions")
    cov_docs_actions = F.covar_pop("docs", "actions")
    cov_docs_days = F.covar_pop("docs", "days")
    cov_actions_days = F.covar_pop("actions", "days")

    det = var_docs * var_actions - cov_docs_actions**2
    doc_coef = F.try_divide(
        var_actions * cov_docs_days - cov_docs_actions * cov_actions_days, det
    )
    action_coef = F.try_divide(
        var_docs * cov_actions_days - cov_docs_actions * cov_docs_days, det
    )
    explained_variance = doc_coef * cov_docs_days + action_coef * cov_actions_days
    estimates = {
        "intercept": F.avg("days")
        - doc_coef * F.avg("docs")
        - action_coef * F.avg("actions"),
        "doc_effect": doc_coef,
        "action_effect": action_coef,
        "r_squared": F.try_divide(explained_variance, F.var_pop("days")),
    }
    is_valid_fit = (
        (F.count("*") >= _MIN_REGRESSION_CLAIMS)
        & has_multiple_values("days")
        & has_multiple_values("docs")
        & has_multiple_values("actions")
        & (cov_docs_actions**2 <= _MAX_SQUARED_CORRELATION * var_docs * var_actions)
    )
    return (
        with_vertical(observations, claims)
        .groupBy(_VERTICAL)
        .agg(
            F.count("*").alias("claims"),
            *(
                F.when(is_valid_fit, value).alias(name)
                for name, value in estimates.items()
            ),
        )
    )
