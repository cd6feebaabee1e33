"""Deduplicate and merge duplicate or conflicting claim records into one row per key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.operators.joins import salted_join
from claimloom.operators.skew import find_hot_keys
from claimloom.plans.rollups import log_totals, payout_totals
from claimloom.sources.feeds import CLAIMS, Feeds

ATTRIBUTES = tuple(name for name in CLAIMS.columns if name != "claim_id")

# Sentinel value that the source system uses for an unknown loss date.
_UNKNOWN_LOSS_DATE = date(1970, 1, 1)


def known_loss_date() -> Column:
    """Return the loss date, replacing the unknown-date sentinel with null."""
    return F.nullif("loss_date", F.lit(_UNKNOWN_LOSS_DATE))


def merge_claim_records(claims: DataFrame) -> DataFrame:
    """Return one row per non-null claim id with the minimum non-null value of each attribute."""
    min_attributes = [F.min(name).alias(name) for name in ATTRIBUTES]
    return (
        claims.where(all_not_null("claim_id")).groupBy("claim_id").agg(*min_attributes)
    )


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Keep one intact record per non-null claim id: the maximum, comparing columns in schema order."""
    return (
        claims.where(all_not_null("claim_id"))
        .groupBy("claim_id")
        .agg(F.max(F.struct(*ATTRIBUTES)).alias("record"))
        .select("claim_id", "record.*")
    )


def build_vertical_lookup(claims: DataFrame, key: str) -> DataFrame:
    """Return the minimum non-null vertical for each non-null claim id or claim reference."""
    min_vertical = F.min("insurance_vertical").alias("insurance_vertical")
    return claims.where(all_not_null(key)).groupBy(key).agg(min_vertical)


def with_vertical(df: DataFrame, claims: DataFrame, key: str = "claim_id") -> DataFrame:
    """Add ``insurance_vertical`` to rows already aggregated by ``key``. Unmatched keys get null.

    If the input may still contain hot keys, use ``salted_join`` with ``build_vertical_lookup``.
    """
    return df.join(build_vertical_lookup(claims, key), key, "left")


def with_payout_totals(
    df: DataFrame, claims: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Join ``payout_totals`` to rows derived from ``claims``, whose references may be skewed."""
    join_key = "claim_reference"
    return salted_join(
        df, payout_totals(payouts), join_key, hot_left=find_hot_keys(claims, join_key)
    )


def claims_with_totals(feeds: Feeds) -> DataFrame:
    """Left join the output of ``merge_claim_records`` to ``log_totals`` and ``payout_totals``."""
    claims_with_log_totals = merge_claim_records(feeds.claims).join(
        log_totals(feeds.log), "claim_id", "left"
    )
    return with_payout_totals(claims_with_log_totals, feeds.claims, feeds.payouts)
