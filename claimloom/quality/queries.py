"""Entry points for running data quality audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.quality import (
    arrivals,
    claim_records,
    deliveries,
    keys,
    links,
    profile,
    reconciliation,
    sampling,
    status_log,
)
from claimloom.sources.storage import store, create_work_folder
from claimloom.sources.tables import (
    EXTRACT_LINES,
    RAW_CLAIMS,
    RAW_LOG,
    RAW_PAYOUTS,
    read_claims_and_log,
    read_claims_and_payouts,
    read_feeds,
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds."""
    return profile.raw_column_profile(read_feeds(spark, data_dir))


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the parsing outcome of every line in the delivered files."""
    return deliveries.extract_file_audit(EXTRACT_LINES.read(spark, data_dir))


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values in delivered files that do not match the declared types."""
    return deliveries.extract_schema_drift(EXTRACT_LINES.read(spark, data_dir))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and referential integrity violations across claims, the log and payouts."""
    return keys.key_integrity_audit(read_feeds(spark, data_dir))


def master_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dashboard join fan-out caused by duplicates, tied steps and shared references."""
    return keys.master_fanout_audit(read_feeds(spark, data_dir))


def linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claim IDs that are connected by shared references or payments."""
    return links.linked_claim_groups(read_feeds(spark, data_dir))


def claim_date_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose dates are missing, inconsistent or outside the policy period."""
    return claim_records.claim_date_exceptions(RAW_CLAIMS.read(spark, data_dir))


def duplicate_claim_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate claims for the same loss on a policy."""
    return claim_records.duplicate_claim_candidates(
        *read_claims_and_log(spark, data_dir)
    )


def status_log_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the status log, write it as a table and return that table."""
    deduplicated = status_log.status_log_dedup(RAW_LOG.read(spark, data_dir))
    return store(deduplicated, f"{output_dir or create_work_folder(spark)}/status_log")


def status_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct status category and label pair with the keyword rules it matches."""
    return status_log.status_vocabulary_audit(RAW_LOG.read(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data changed each month's activity and paid total after close."""
    log = RAW_LOG.read(spark, data_dir)
    payouts = RAW_PAYOUTS.read(spark, data_dir)
    return arrivals.late_arrival_restatement(log, payouts)


def claim_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose recorded status does not match the status log."""
    return reconciliation.claim_status_reconciliation(
        *read_claims_and_log(spark, data_dir)
    )


def settlement_payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose logged settlement or payment status does not match their payouts."""
    return reconciliation.settlement_payout_reconciliation(read_feeds(spark, data_dir))


def spotcheck_sample(
    spark: SparkSession, data_dir: str, salt: str = "2025-01"
) -> DataFrame:
    """Return a deterministic 2% sample of claims, stratified by vertical and payment status."""
    return sampling.spotcheck_sample(*read_claims_and_payouts(spark, data_dir), salt)
