"""Test invariants that must hold across analyses and under input transformations."""

import pytest
from pyspark.sql import functions as F

from claimloom.finance.payments import payment_lifecycle
from claimloom.jobs.spotcheck import spotcheck_claim
from claimloom.plans.rollups import agg_payout
from claimloom.sources.tables import RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS
from claimloom.workflow.backlog import backlog_aging, backlog_roll_forward
from tests.awkward_data import generate_edge_case_rows
from tests.rows import claim, payout, step
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def content():
    rows_by_table = generate_edge_case_rows(seed=2)
    return [rows_by_table[table] for table in (RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS)]


@pytest.fixture(scope="module")
def feeds(make_feeds, content):
    return make_feeds(*content)


def test_payment_count_matches_payout_attempts_per_reference(feeds):
    attempts_df = agg_payout(feeds.payouts).select(
        "claim_reference", "total_payout_attempts"
    )
    payment_counts_df = (
        payment_lifecycle(feeds.payouts).groupBy("claim_reference").count()
    )
    assert_same_rows(
        payment_counts_df, attempts_df.dropna().where("total_payout_attempts > 0")
    )


def test_backlog_roll_forward_reconciles_with_aging_at_month_end(feeds):
    roll_forward_df = backlog_roll_forward(feeds.claims, feeds.log).where(
        "open_at_end > 0"
    )
    grouped_aging = backlog_aging(feeds.claims, feeds.log).groupBy(
        "insurance_vertical", "month_end"
    )
    month_end_df = roll_forward_df.select(
        "insurance_vertical", F.last_day("month_start"), "open_at_end"
    )
    assert_same_rows(month_end_df, grouped_aging.sum("open_claims"))
