"""Entry points that run the workflow analyses on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_DATE
from claimloom.operators.skew import materialize_if_needed
from claimloom.sources.storage import store, create_work_folder
from claimloom.sources.tables import EVENTS, RAW_LOG, RAW_PAYOUTS, read_claims_and_log
from claimloom.workflow import (
    backlog,
    discovery,
    outcomes,
    spells,
    timeline,
    transitions,
)


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's intervals in a status category, with their durations."""
    return spells.status_spells(RAW_LOG.read(spark, data_dir))


def rework_and_reopening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims that revisit a category or reopen after a decision, and the days this adds."""
    return spells.rework_and_reopening(RAW_LOG.read(spark, data_dir))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between categories, per vertical."""
    return transitions.status_transition_matrix(*read_claims_and_log(spark, data_dir))


def workflow_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workflow variants (distinct status sequences) by claim count."""
    return transitions.workflow_variants(RAW_LOG.read(spark, data_dir))


def step_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps with unusually long durations for their vertical and category."""
    return transitions.step_delay_outliers(*read_claims_and_log(spark, data_dir))


def stuck_claims_worklist(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List open claims with no status change for more than 14 days, ranked within each vertical."""
    return backlog.stuck_claims_worklist(*read_claims_and_log(spark, data_dir), as_of)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open claims at the end of each day, by vertical and category."""
    return backlog.daily_backlog(*read_claims_and_log(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open claims at each month end, banded by idle days."""
    return backlog.backlog_aging(*read_claims_and_log(spark, data_dir))


def backlog_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly backlog changes into new, reopened, sent-to-payment and closed claims."""
    return backlog.backlog_roll_forward(*read_claims_and_log(spark, data_dir))


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each terminal category from each open category, per vertical."""
    return outcomes.outcome_probabilities(*read_claims_and_log(spark, data_dir))


def expected_remaining_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected steps and days to a decision from each category, per vertical."""
    return outcomes.expected_remaining_work(*read_claims_and_log(spark, data_dir))


def workflow_model_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vertical's workflow transitions as sequence, choice, loop or noise."""
    return discovery.discover_workflow(
        discovery.count_claim_transitions(*read_claims_and_log(spark, data_dir))
    )


def workflow_model_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover and save each vertical's workflow model, then score each claim's conformance."""
    transition_counts = materialize_if_needed(
        discovery.count_claim_transitions(*read_claims_and_log(spark, data_dir))
    )
    path = f"{output_dir or create_work_folder(spark)}/workflow_model"
    return discovery.score_conformance(
        transition_counts, store(discovery.discover_workflow(transition_counts), path)
    )


def claim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status changes and payments into one ordered timeline per claim reference."""
    return timeline.claim_timeline(
        RAW_LOG.read(spark, data_dir), RAW_PAYOUTS.read(spark, data_dir)
    )
