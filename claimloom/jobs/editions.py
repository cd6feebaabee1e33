"""Diff two claim master snapshots for downstream systems that consume only changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.plans.master import feeds_known_at, one_row_master
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import store

# Absolute tolerance for floating-point differences caused by summation order.
_TOLERANCE = 1e-4


def _differs(column: str, dtype: str) -> Column:
    old, new = F.col("old")[column], F.col(column)
    is_close = F.abs(new - old) <= _TOLERANCE if dtype == "double" else F.lit(False)
    return ~old.eqNullSafe(new) & ~is_close.eqNullSafe(True)


def claim_master_changes(
    feeds: Feeds, start_date: date, end_date: date, output_dir: str
) -> DataFrame:
    """Write the claims that were added or changed between two start-of-day snapshots.

    Their full new master rows are written to ``<output_dir>/claim_master_changes``. Returns the
    change type, the changed column names, and the old and new status category and amount paid.
    """
    old_df, new_df = (
        one_row_master(feeds_known_at(feeds, day)) for day in (start_date, end_date)
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_differs(name, dtype), name) for name, dtype in new_df.dtypes)
    )
    is_added = F.isnull("old")
    changes = (
        new_df.join(
            old_df.select("claim_id", F.struct("*").alias("old")), "claim_id", "left"
        )
        .where(is_added | (changed_columns != ""))
        .select(
            *new_df.columns,
            F.when(is_added, "added").otherwise("changed").alias("change_type"),
            F.when(~is_added, changed_columns).alias("changed_columns"),
            F.col("old.ops_latest_status_category").alias("old_category"),
            F.col("old.fin_total_payout_amount_usd").alias("old_paid_usd"),
        )
    )
    return store(changes, f"{output_dir}/claim_master_changes").selectExpr(
        "claim_id",
        "change_type",
        "changed_columns",
        "old_category",
        "ops_latest_status_category AS new_category",
        "old_paid_usd",
        "fin_total_payout_amount_usd AS new_paid_usd",
    )
