"""Hand-computed expected values for three claims across all model layers, plus edge cases."""

from datetime import date

import pytest

from claimloom.jobs.layers import build_relations
from claimloom.plans import facts, rollups
from claimloom.sources.storage import materialize
from tests.rows import claim, payout, step
from tests.support import assert_same_rows, parse_utc, collect_tuples, values


def _day(month_and_day):
    return parse_utc(f"2024-{month_and_day}")


@pytest.fixture(scope="module")
def feeds(make_feeds):
    """C1 is settled and paid, C2 has no activity, and C3's last two steps share a timestamp."""
    claims = [
        claim(1, "Motor", reported="2024-01-10", loss="2024-01-05"),
        claim(2, "Motor", reported="2025-02-01", loss=None),
        claim(3, "Home", reported="2024-03-01", loss="2024-12-31"),
    ]
    log = [
        step(1, "2024-01-10", "Submitted", "Claim Submitted"),
        step(1, "2024-01-12", "Action Required", "Document Requested"),
        step(1, "2024-01-20", "Settled", "Claim Approved", received="2024-02-15"),
        step(3, "2024-03-01", "Submitted"),
        step(3, "2024-03-20", "Processing", "Payment Paid"),
        step(3, "2024-03-20", "Closed", "Missing Info"),
    ]
    payouts = [
        payout(1, "2024-01-15", "P1", "Failed", 100),
        payout(1, "2024-01-22", "P1", "Completed", 100),
        payout(1, "2024-01-25", "P2", "COMPLETED", 50),
        payout(3, "2024-03-05", "P3", "Pending", 70),
    ]
    return make_feeds(claims, log, payouts)


@pytest.fixture(scope="module")
def layers(feeds):
    return build_relations(
        feeds, date(2024, 6, 1), keep=lambda name, build: materialize(build())
    )


def test_policy_flags(layers):
    flags_df = layers["fact_claim"].select(
        "claim_id", *layers["fact_claim"].columns[-3:]
    )
    expected = [
        ("C1", True, True, True),
        ("C2", False, False, True),
        ("C3", True, True, True),
    ]
    assert_same_rows(flags_df, expected)


def test_steps_are_sequenced_and_latest_ties_are_all_current(layers):
    columns = (
        "claim_id",
        "step_sequence",
        "status_category",
        "days_in_step",
        "is_current_step",
    )
    expected = [
        ("C1", 1, "Submitted", None, False),
        ("C1", 2, "Action Required", 2, False),
        ("C1", 3, "Settled", 8, True),
        ("C3", 1, "Submitted", None, False),
        ("C3", 2, "Closed", 19, True),
        ("C3", 3, "Processing", 0, True),
    ]
    assert_same_rows(layers["fact_claim_status"].select(*columns), expected)


def test_payment_sequence(layers):
    actual_df = layers["fact_claim_payout"].select("payout_status", "payment_sequence")
    assert_same_rows(
        actual_df, [("Failed", 1), ("Completed", 2), ("COMPLETED", 3), ("Pending", 1)]
    )


def test_workflow_metrics(layers):
    settled_at = _day("01-20")
    closed_at = _day("03-20")
    expected = [
        (
            "C1",
            _day("01-10"),
            settled_at,
            1,
            settled_at,
            1,
            settled_at,
            0,
            None,
            5.0,
            3,
            1,
            1,
        ),
        ("C3", _day("03-01"), closed_at, 0, None, 0, None, 1, closed_at, 9.5, 3, 0, 1),
    ]
    assert_same_rows(layers["agg_logs"], expected)


def test_payment_metrics(layers):
    timestamps = map(_day, ["01-15", "01-25", "01-22", "01-25"])
    expected = [
        ("R1", 1, 1, 150.0, 2, 2, 8.5, 2, 3, 10, *timestamps),
        (
            "R3",
            1,
            0,
            0.0,
            0,
            1,
            None,
            None,
            None,
            0,
            _day("03-05"),
            _day("03-05"),
            None,
            None,
        ),
    ]
    assert_same_rows(layers["agg_payout"], expected)


def test_null_timestamp_step_sorts_first_and_is_excluded_from_gaps(make_feeds):
    _, log_df, _ = make_feeds(
        log=[step(1, t) for t in ("2024-01-02 00:01", None, "2024-01-01 23:59")]
    )
    steps_df = facts.fact_claim_status(log_df).select(
        "step_sequence", "days_in_step", "is_current_step"
    )
    assert_same_rows(steps_df, [(1, None, None), (2, None, False), (3, 1, True)])
    assert collect_tuples(
        rollups.agg_logs(log_df), "avg_days_between_steps", "total_steps_count"
    ) == [(0, 3)]


def test_avg_days_between_steps_rounds_half_up(make_feeds):
    _, log_df, _ = make_feeds(
        log=[step(1, "2024-01-01 00:00:00.900"), step(1, "2024-01-02 00:07:12")]
    )
    assert values(rollups.agg_logs(log_df), "avg_days_between_steps") == [1.01]


def test_tied_payouts_share_rank_and_null_amounts_are_counted(make_feeds):
    payouts = [
        payout(1, None, "P0", "Pending"),
        payout(1, "2024-01-02", "P1", "Failed"),
        payout(1, "2024-01-02", "P2", amount=None),
        payout(1, "2024-01-03", "P3", amount=5),
        payout(2, "2024-01-03", "P4", amount=None),
    ]
    rollup_df = rollups.agg_payout(make_feeds(payouts=payouts).payouts)
    rank_columns = (
        "min_payout_steps_to_first_payout",
        "max_payout_steps_to_last_payout",
    )
    actual_df = rollup_df.select(
        "claim_reference", "total_payout_amount_usd", "total_payouts", *rank_columns
    )
    assert_same_rows(actual_df, [("R1", 5.0, 2, 2, 4), ("R2", None, 1, 1, 1)])
