"""Publish the claim master to Parquet as ``claim_master_by_month``, partitioned by report month."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.plans.master import claim_master, claim_master_for
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import (
    exists,
    list_names,
    materialize,
    rename,
    store,
    work_scope,
)

UNKNOWN_MONTH = "unknown"
_MONTH_COL = "report_month"
_TABLE = "claim_master_by_month"
_SWAP_DIR = f"_{_TABLE}_swaps"


def _reported_in(month: str) -> Column:
    """Build a month filter directly on ``reported_date`` to allow Parquet predicate pushdown."""
    if month == UNKNOWN_MONTH:
        return F.isnull("reported_date")
    month_start = date.fromisoformat(f"{month}-01")
    return F.col("reported_date").between(
        F.lit(month_start), F.last_day(F.lit(month_start))
    )


@work_scope()
def publish_master(feeds: Feeds, output_dir: str) -> None:
    """Overwrite the whole table. Claims without a report date go to the "unknown" partition."""
    path = f"{output_dir}/{_TABLE}"
    month = F.coalesce(F.date_format("reported_date", "yyyy-MM"), F.lit(UNKNOWN_MONTH))
    master = claim_master(feeds)
    _complete_partition_swaps(master.sparkSession, output_dir)
    # Rebalance so that a small month gets one file and a large month is split across tasks.
    rebalanced_df = master.withColumn(_MONTH_COL, month).hint("rebalance", _MONTH_COL)
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(_MONTH_COL).parquet(path)
    if not any(
        name.startswith(_MONTH_COL) for name in list_names(master.sparkSession, path)
    ):
        # An empty table still needs one file to preserve its schema.
        master.limit(0).write.parquet(f"{path}/{_MONTH_COL}={UNKNOWN_MONTH}")


@work_scope()
def republish_month(feeds: Feeds, output_dir: str, month: str) -> None:
    """Rebuild one month's partition ("YYYY-MM" or "unknown"), leaving the others untouched.

    The month's claims are rebuilt from all their log rows and payouts, regardless of date. The new
    files are staged next to the table and swapped in by renaming, so a crash leaves either the old
    partition or a pending swap that the next read or write completes. Replaced files remain next to
    the table, subject to the storage retention policy.
    """
    claims = materialize(feeds.claims.where(_reported_in(month)))
    spark = claims.sparkSession
    swap_dir = f"{output_dir}/{_SWAP_DIR}"
    partition = f"{_MONTH_COL}={month}"
    _complete_partition_swaps(spark, output_dir)
    if exists(spark, f"{output_dir}/{_TABLE}/{partition}") or not claims.isEmpty():
        store(claim_master_for(claims, feeds.log, feeds.payouts), f"{swap_dir}/writing")
        rename(spark, f"{swap_dir}/writing", f"{swap_dir}/ready/{partition}")
        _complete_partition_swaps(spark, output_dir)


def _complete_partition_swaps(spark: SparkSession, output_dir: str) -> None:
    swap_dir = f"{output_dir}/{_SWAP_DIR}"
    for partition in list_names(spark, f"{swap_dir}/ready"):
        target_path = f"{output_dir}/{_TABLE}/{partition}"
        if exists(spark, target_path):
            rename(
                spark,
                target_path,
                f"{swap_dir}/replaced/{partition}/{uuid.uuid4().hex}",
            )
        rename(spark, f"{swap_dir}/ready/{partition}", target_path)


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published master, with ``report_month`` as its last column."""
    _complete_partition_swaps(spark, output_dir)
    return spark.read.parquet(f"{output_dir}/{_TABLE}")


def monthly_control_totals(published: DataFrame) -> DataFrame:
    """Compute monthly row, claim and open-row counts and payout totals for reconciliation."""
    return published.groupBy(_MONTH_COL).agg(
        F.count("*").alias("master_rows"),
        F.count_distinct("claim_id").alias("claims"),
        F.count_if(F.col("ops_is_terminal_status") == 0).alias("open_rows"),
        F.sum("fin_total_payout_amount_usd").alias("total_payout_usd"),
    )
