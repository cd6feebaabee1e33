"""Backfills that build the incremental tables from a data directory, one load at a time.

Each backfill replays one load to simulate a scheduler retry, which is a no-op.
Without an ``output_dir``, output goes to a temporary directory scoped to the application.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import midnight
from claimloom.incremental import claims
from claimloom.incremental.master import FIRST_LOAD, MasterTable
from claimloom.incremental.status_facts import StatusFactsTable
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import store, create_work_folder
from claimloom.sources.tables import AMENDMENTS, RAW_CLAIMS, RAW_LOG, read_feeds

# Start dates of the second and third loads of a backfill.
LOAD_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 1))


def _build_load_filters(
    column: str, cutoffs: Sequence[Column | int]
) -> dict[int, Column]:
    """Map each load number to a range predicate on ``column``."""
    starts = [F.lit(True), *(F.col(column) >= cutoff for cutoff in cutoffs)]
    ends = [*(F.col(column) < cutoff for cutoff in cutoffs), F.lit(True)]
    return {
        load_id: start & end
        for load_id, (start, end) in enumerate(zip(starts, ends), FIRST_LOAD)
    }


def claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the amendments into the snapshot in batches and return the current claims."""
    table = claims.ClaimsTable(
        spark, f"{output_dir or create_work_folder(spark)}/current_claims"
    )
    table.start(RAW_CLAIMS.read(spark, data_dir))

    amendments = AMENDMENTS.read(spark, data_dir)
    min_id, max_id = (
        amendments.agg(F.min("amendment_id"), F.max("amendment_id")).fillna(0).first()
    )
    cutoffs = [min_id + (max_id - min_id) * n // batches for n in range(1, batches)]
    filters = _build_load_filters("amendment_id", cutoffs)
    for load_id, predicate in filters.items():
        table.amend(load_id, amendments.where(predicate))
    table.amend(FIRST_LOAD, amendments.where(filters[FIRST_LOAD]))
    return table.read()


def claim_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each claim's status, classification and key dates."""
    snapshot = RAW_CLAIMS.read(spark, data_dir)
    amendments = AMENDMENTS.read(spark, data_dir)
    history = claims.claim_attribute_history(snapshot, amendments)
    return store(history, f"{output_dir or create_work_folder(spark)}/claim_history")


def status_facts_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the status log incrementally by arrival time and return the sequenced status facts."""
    table = StatusFactsTable(
        spark, f"{output_dir or create_work_folder(spark)}/status_facts"
    )
    log = RAW_LOG.read(spark, data_dir)
    filters = _build_load_filters("received_at", [midnight(day) for day in cutoffs])
    for load_id in [*filters, max(filters)]:
        table.add(load_id, log.where(filters[load_id]))
    return table.read()


def claim_master_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load log rows and payouts incrementally, apply the amendments and return the claim master."""
    table = MasterTable(
        spark, f"{output_dir or create_work_folder(spark)}/claim_master"
    )
    snapshot, log, payouts = read_feeds(spark, data_dir)
    filters = _build_load_filters("received_at", [midnight(day) for day in cutoffs])
    table.start(
        Feeds(
            snapshot, log.where(filters[FIRST_LOAD]), payouts.where(filters[FIRST_LOAD])
        )
    )
    for load_id in [*filters, max(filters)][1:]:
        table.add_activity(
            load_id, log.where(filters[load_id]), payouts.where(filters[load_id])
        )
    table.amend(max(filters) + 1, AMENDMENTS.read(spark, data_dir))
    return table.read()
