"""Status log deduplication and auditing of status categories and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.statuses import (
    PAYING_CATEGORIES,
    UNDECIDED_CATEGORIES,
    in_categories,
    is_terminal,
    step_flags,
)
from claimloom.sources.feeds import LOG


def status_log_dedup(log: DataFrame) -> DataFrame:
    """Deduplicate the log, adding each row's occurrence count and first and last arrival times."""
    return log.groupBy(LOG.columns).agg(
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def status_vocabulary_audit(log: DataFrame) -> DataFrame:
    """List each distinct status category and label pair with the keyword rules it matches.

    Use this to detect new labels and false-positive milestone matches, such as "Not approved".
    """
    is_active = in_categories(
        "status_category", *UNDECIDED_CATEGORIES, *PAYING_CATEGORIES
    )
    category_class = F.when(is_terminal(), "terminal").when(is_active, "active")
    return (
        log.groupBy("status_category", "status_label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("claim_id").alias("claims"),
            F.min("transition_ts").alias("first_seen_ts"),
            F.max("transition_ts").alias("last_seen_ts"),
        )
        .withColumns(
            {"category_class": category_class.otherwise("unknown"), **step_flags()}
        )
    )
