"""Entry points that run the jobs on the tables in a data directory.

Without an ``output_dir``, output goes to a temporary directory scoped to the application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import REPORTING_DATE
from claimloom.jobs import archive, editions, ingest, publish, spotcheck
from claimloom.sources.feeds import CLAIMS, LOG, PAYOUTS
from claimloom.sources.storage import create_work_folder
from claimloom.sources.tables import EXTRACT_LINES, SPOTCHECK_REQUESTS, read_feeds

ARCHIVE_CUTOFF = date(2024, 1, 1)
EDITION_DAYS = (date(2024, 6, 1), date(2024, 7, 1))


def _get_oldest_request(
    spark: SparkSession, data_dir: str
) -> tuple[str | None, str | None]:
    request = SPOTCHECK_REQUESTS.read(spark, data_dir).orderBy("request_id").first()
    return (request.claim_id, request.claim_reference) if request else (None, None)


def spotcheck_layers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register each layer for the oldest request's claim as a view and profile its columns."""
    keys = _get_oldest_request(spark, data_dir)
    layers = spotcheck.spotcheck_layers(read_feeds(spark, data_dir), *keys, as_of)
    return spotcheck.column_summary({name: spark.table(name) for name in layers})


def spotcheck_claim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export every layer for the oldest request's claim and return its master rows."""
    keys = _get_oldest_request(spark, data_dir)
    target_dir = output_dir or create_work_folder(spark)
    return spotcheck.spotcheck_claim(
        read_feeds(spark, data_dir), *keys, target_dir, as_of
    )


def spotcheck_claim_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export every layer for all requested claims and return their master rows."""
    requests = SPOTCHECK_REQUESTS.read(spark, data_dir)
    target_dir = output_dir or create_work_folder(spark)
    return spotcheck.spotcheck_claims(
        read_feeds(spark, data_dir), requests, target_dir, as_of
    )


def ingest_claims_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered claim files into a typed table."""
    lines = EXTRACT_LINES.read(spark, data_dir)
    return ingest.ingest_feed(lines, CLAIMS, output_dir or create_work_folder(spark))


def ingest_claim_logs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered status log files into a typed table."""
    lines = EXTRACT_LINES.read(spark, data_dir)
    return ingest.ingest_feed(lines, LOG, output_dir or create_work_folder(spark))


def ingest_payouts_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered payout files into a typed table."""
    lines = EXTRACT_LINES.read(spark, data_dir)
    return ingest.ingest_feed(lines, PAYOUTS, output_dir or create_work_folder(spark))


def extract_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered feed files, write the claim master and return the executive summary."""
    lines = EXTRACT_LINES.read(spark, data_dir)
    return ingest.extract_to_dashboard(lines, output_dir or create_work_folder(spark))


def publish_master_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "2024-06",
) -> DataFrame:
    """Publish the master by report month, rebuild one month, and return the control totals."""
    feeds = read_feeds(spark, data_dir)
    target_dir = output_dir or create_work_folder(spark)
    publish.publish_master(feeds, target_dir)
    publish.republish_month(feeds, target_dir, month)
    return publish.monthly_control_totals(publish.read_published(spark, target_dir))


def claim_master_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[date, date] = EDITION_DAYS,
) -> DataFrame:
    """Return the claims that were added or changed in the master between two snapshot dates."""
    target_dir = output_dir or create_work_folder(spark)
    return editions.claim_master_changes(
        read_feeds(spark, data_dir), *cutoffs, target_dir
    )


def finished_claims_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Split the feeds into a finished-claim archive and a live store, and return their counts."""
    target_dir = output_dir or create_work_folder(spark)
    return archive.archive_finished_claims(
        read_feeds(spark, data_dir), cutoff, target_dir
    )
