"""Deterministic stratified sampling of claims for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import null_safe_join
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import merge_claim_records, with_payout_totals

_STRATUM = ["insurance_vertical", "is_paid"]
# Hashes are uniform, so their hex prefix splits any stratum evenly into 65,536 ordered buckets.
_BUCKET_DIGITS = 4


def spotcheck_sample(
    claims: DataFrame, payouts: DataFrame, salt: str, one_in: int = 50
) -> DataFrame:
    """Sample one in ``one_in`` claims, and at least one, per vertical and payment status.

    Claims are selected in order of the SHA-256 hash of ``salt:claim_id``, so the same salt yields
    the same sample. ``weight`` is the number of claims that each sampled claim represents. Only
    the buckets that contribute to the sample are sorted.
    """
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), "claim_id"), 256)
    population = materialize_if_needed(
        with_payout_totals(merge_claim_records(claims), claims, payouts).select(
            "claim_id",
            "claim_reference",
            "insurance_vertical",
            F.col("has_completed_payout_flag").eqNullSafe(1).alias("is_paid"),
            F.substring(digest, 1, _BUCKET_DIGITS).alias("bucket"),
        )
    )
    bucket_keys = [*_STRATUM, "bucket"]
    stratum_window = Window.partitionBy(_STRATUM)
    sampled_buckets = (
        population.groupBy(bucket_keys)
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("stratum_claims", F.sum("count").over(stratum_window))
        .withColumn("draws", F.ceil(F.col("stratum_claims") / one_in))
        .where(F.col("before") < F.col("draws"))
    )
    sample_rank = F.col("before") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(digest)
    )
    weight = F.col("stratum_claims") / F.col("draws")
    return (
        null_safe_join(population, sampled_buckets, bucket_keys)
        .withColumns({"draw_no": sample_rank.cast("int"), "weight": weight})
        .where(F.col("draw_no") <= F.col("draws"))
        .select(
            "claim_id",
            "claim_reference",
            *_STRATUM,
            "draw_no",
            "stratum_claims",
            "weight",
        )
    )
