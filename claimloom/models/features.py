"""Claim features for the models, as low-cardinality categorical string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName, as_column, normalize_text
from claimloom.plans.claims import known_loss_date

UNKNOWN = "unknown"


def to_category(column: ColumnOrName) -> Column:
    """Normalize case and trim whitespace, mapping null or blank strings to "unknown"."""
    return F.coalesce(F.nullif(normalize_text(column), F.lit("")), F.lit(UNKNOWN))


def bucketize(value: ColumnOrName, *boundaries: int) -> Column:
    """Return the bucket label for an integer value, given ascending bucket boundaries."""
    value = as_column(value)
    bucket = F.when(value.isNull(), UNKNOWN).when(
        value < boundaries[0], f"under {boundaries[0]}"
    )
    for low, high in zip(boundaries, boundaries[1:]):
        bucket = bucket.when(value < high, f"{low} to {high - 1}")
    return bucket.otherwise(f"{boundaries[-1]} or more")


def cross_features(*features: Column) -> Column:
    """Build a feature cross so that a linear model can learn interactions."""
    return F.concat_ws(" / ", *features)


def _cover_period_category(event_date: Column) -> Column:
    start = F.col("policy_start_date")
    end = F.col("policy_end_date")
    outside_cover = F.when(event_date < start, "before cover").when(
        event_date > end, "after cover"
    )
    return outside_cover.when(event_date.between(start, end), "within cover").otherwise(
        UNKNOWN
    )


def intake_features() -> dict[str, Column]:
    """Return the features available at intake: vertical, claim type and date-derived features."""
    vertical = to_category("insurance_vertical")
    claim_type = to_category("claim_type_category")
    loss_date = known_loss_date()
    return {
        "vertical": vertical,
        "claim_type": claim_type,
        "product": cross_features(vertical, claim_type),
        "loss_timing": _cover_period_category(loss_date),
        "report_timing": _cover_period_category(F.col("reported_date")),
        "days_to_report": bucketize(
            F.datediff("reported_date", loss_date), 0, 3, 8, 15, 31, 61
        ),
        "days_insured": bucketize(
            F.datediff(loss_date, "policy_start_date"), 0, 15, 31, 181
        ),
    }
