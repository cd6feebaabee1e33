"""Approximate distinct counts of active claims per category, from mergeable monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import utc_day
from claimloom.workflow.histories import filter_timestamped_steps

# A theta sketch retains the 2^13 smallest hashes: at most 64 KB, with a standard error near 1.1%.
# Unlike an HLL sketch, it gives the same estimate regardless of row order.
_SKETCH_SIZE_LOG2 = 13


def monthly_activity_sketches(log: DataFrame) -> DataFrame:
    """Count transitions and build a theta sketch of claim ids per category and month."""
    month = F.date_format(utc_day("transition_ts"), "yyyy-MM")
    return (
        filter_timestamped_steps(log)
        .groupBy(F.lower("status_category").alias("category"), month.alias("month"))
        .agg(
            F.count("*").alias("transitions"),
            # Hash first to count empty-string claim ids, which the sketch would otherwise skip.
            F.theta_sketch_agg(F.xxhash64("claim_id"), _SKETCH_SIZE_LOG2).alias(
                "sketch"
            ),
        )
    )


def active_claims(sketches: DataFrame) -> DataFrame:
    """Sum transitions and estimate distinct claims per category for each month, year and "all"."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    approx_claims = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2)
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("transitions").alias("transitions"),
            approx_claims.alias("approx_claims"),
        )
    )
