"""Rank claims by a multivariate anomaly score over their dates, workflow and payments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import flag
from claimloom.functions.columns import normalize_text, alias_columns
from claimloom.functions.dates import days_between
from claimloom.functions.money import is_finite
from claimloom.models.features import cross_features, to_category
from claimloom.operators.joins import lookup_join
from claimloom.operators.ranking import rank_descending
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import claims_with_totals, known_loss_date
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import materialize

_NEW_POLICY_DAYS = 14
_MAX_REASONS = 3
# Minimum contribution to the squared score to report a signal as a reason: two standard deviations.
_MIN_REASON_SCORE = 4.0
# Added to every variance so that one very rare binary signal cannot dominate the score.
_VARIANCE_FLOOR = 0.02


def _signal_columns() -> dict[str, Column]:
    """Build the signal expressions: 0/1 flags, and log-scaled counts and amounts (null if unknown)."""
    loss_date = known_loss_date()
    payout_amount = F.col("total_payout_amount_usd")
    days_insured = F.datediff(loss_date, "policy_start_date")
    is_paid = F.col("has_completed_payout_flag") == 1
    is_settled = F.col("reached_settled_flag")
    signals = {
        "loss_outside_cover": flag(
            (days_insured < 0) | (loss_date > F.col("policy_end_date"))
        ),
        "loss_on_new_policy": flag(days_insured.between(0, _NEW_POLICY_DAYS)),
        "reported_before_loss": flag(F.col("reported_date") < loss_date),
        "days_to_report": F.log1p(F.datediff("reported_date", loss_date)),
        "steps": F.log1p("total_steps_count"),
        "days_in_workflow": F.log1p(
            days_between("first_transition_ts", "last_transition_ts")
        ),
        "document_requests": F.log1p("cnt_doc_missing_status"),
        "payment_attempts": F.log1p(F.coalesce("total_payout_attempts", F.lit(0))),
        "paid_without_settlement": flag(is_paid & ~is_settled.eqNullSafe(1)),
        "amount_for_product": F.when(
            is_finite(payout_amount) & (payout_amount > 0), F.log1p(payout_amount)
        ),
    }
    return {name: signal.cast("double") for name, signal in signals.items()}


def _compute_claim_signals(feeds: Feeds, signals: dict[str, Column]) -> DataFrame:
    """Compute each claim's signals, centring amounts on the mean for its vertical and claim type."""
    product = cross_features(
        to_category("insurance_vertical"), to_category("claim_type_category")
    ).alias("product")
    claims = materialize(
        claims_with_totals(feeds).select(
            "claim_id", "insurance_vertical", product, *alias_columns(signals)
        )
    )
    product_means = claims.groupBy("product").agg(
        F.avg("amount_for_product").alias("usual_amount")
    )
    relative_amount = F.col("amount_for_product") - F.col("usual_amount")
    return lookup_join(claims, product_means, "product").withColumn(
        "amount_for_product", relative_amount
    )


def _centre_signals(claims: DataFrame, signal_names: list[str]) -> DataFrame:
    """Add ``offsets``, an array of mean-centred signals. Nulls are imputed with the mean."""
    means = claims.agg(*map(F.avg, signal_names)).first()
    deviations = [
        F.coalesce(F.col(name) - mean, F.lit(0.0))
        for name, mean in zip(signal_names, means)
    ]
    return claims.withColumn("offsets", F.array(*deviations))


def _compute_precision_matrix(centred: DataFrame, num_signals: int) -> np.ndarray:
    """Compute the inverse covariance matrix of ``offsets``.

    Only ``num_signals ** 2`` values are collected to the driver.
    """
    covariance_exprs = [
        f"avg(offsets[{i}] * offsets[{j}])"
        for i in range(num_signals)
        for j in range(num_signals)
    ]
    covariance = np.array(centred.selectExpr(covariance_exprs).first(), float).reshape(
        num_signals, num_signals
    )
    return np.linalg.inv(
        np.nan_to_num(covariance) + _VARIANCE_FLOOR * np.eye(num_signals)
    )


def suspicious_claim_scores(feeds: Feeds) -> DataFrame:
    """Score and rank every claim by Mahalanobis distance from the mean, listing the top reasons.

    The distance accounts for correlations between signals, so many steps in very few days can be an
    outlier even if neither value is one alone. A high score means anomalous, not fraudulent.
    """
    signals = _signal_columns()
    signal_names = list(signals)
    claims = _centre_signals(_compute_claim_signals(feeds, signals), signal_names)

    deviations = [F.col("offsets")[i] for i in range(len(signal_names))]
    contributions = [
        deviation
        * sum(float(weight) * other for weight, other in zip(weights, deviations))
        for deviation, weights in zip(
            deviations, _compute_precision_matrix(claims, len(signal_names))
        )
    ]
    score = F.sqrt(F.abs(F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)))
    top_contributions = F.slice(
        F.sort_array(F.arrays_zip("parts", "names"), asc=False), 1, _MAX_REASONS
    )
    reasons = F.filter(
        top_contributions, lambda reason: reason["parts"] >= _MIN_REASON_SCORE
    )["names"]
    scored = claims.withColumns(
        {"parts": F.array(*contributions), "names": F.lit(signal_names)}
    ).select(
        "claim_id",
        "insurance_vertical",
        F.round(score, 6).alias("score"),
        F.array_join(reasons, ", ").alias("reasons"),
    )
    ranked = rank_descending(
        materialize_if_needed(scored), "score", "review_rank"
    ).rows()
    return ranked.select(*scored.columns, "review_rank")


def fraud_review_yield(
    scores: DataFrame, reviews: DataFrame, bands: int = 10
) -> DataFrame:
    """Compute the fraud rate in each band of ``suspicious_claim_scores``. Band 1 scores highest.

    A claim's verdict comes from its latest review with an outcome of fraud or cleared. Claims are
    not randomly sampled for review, so the rates apply only to reviewed claims.
    """
    is_fraud = F.max_by(
        normalize_text("outcome") == "fraud", F.struct("reviewed_at", "review_id")
    )
    resolved_reviews = reviews.where(normalize_text("outcome").isin("fraud", "cleared"))
    verdicts = resolved_reviews.groupBy("claim_id").agg(is_fraud.alias("is_fraud"))
    scores = materialize(scores)
    band = F.floor((F.col("review_rank") - 1) * bands / max(scores.count(), 1)) + 1
    return (
        scores.join(verdicts, "claim_id", "left")
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.min("score").alias("least_score"),
            F.count("*").alias("claims"),
            F.count("is_fraud").alias("reviewed_claims"),
            F.count_if("is_fraud").alias("fraud_claims"),
        )
        .withColumn("fraud_rate", F.try_divide("fraud_claims", "reviewed_claims"))
    )
