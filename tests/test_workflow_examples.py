"""Tests for workflow analyses on small synthetic inputs with hand-calculated results."""

from claimloom.workflow import queries
from tests.rows import claim, day, payout, step
from tests.support import assert_same_rows, parse_utc, collect_tuples


def _make_claim_steps(claim_number, **day_by_category):
    """Build a claim's January 2024 status steps. Digit suffixes distinguish repeated categories."""
    return [
        step(claim_number, f"2024-01-{n:02}", category.rstrip("123"))
        for category, n in day_by_category.items()
    ]


def test_status_spell_ends_when_category_changes(run):
    log = [*_make_claim_steps(1, Submitted=1, SUBMITTED=2), step(1, None)]
    log += [step(1, "2024-01-03 12:00", None), step(1, "2024-01-03 12:00", "Closed")]
    transition_ts = parse_utc("2024-01-03 12:00")
    expected = [
        ("C1", 1, "submitted", 2, parse_utc("2024-01-01"), transition_ts, 2.5),
        ("C1", 2, None, 1, transition_ts, transition_ts, 0.0),
        ("C1", 3, "closed", 1, transition_ts, None, None),
    ]
    assert_same_rows(run(queries.status_spells, log=log), expected)


def test_step_can_count_as_both_rework_and_reopening(run):
    log = _make_claim_steps(
        1, Processing=1, Closed=2, Processing1=4, Processing2=5, Closed1=9
    )
    log += [
        *_make_claim_steps(2, Settled=1),
        step(2, "2024-01-02", "Payment Processing"),
    ]
    result_df = run(queries.rework_and_reopening, log=log)
    assert collect_tuples(result_df) == [
        ("C1", 2, 1, parse_utc("2024-01-04"), "closed", 5)
    ]


def test_settled_to_payment_transition_does_not_reopen_claim(run):
    log = [
        *_make_claim_steps(1, Submitted=1, Settled=2),
        step(1, "2024-02-01", "Payment Processing"),
    ]
    log += [
        *_make_claim_steps(2, Declined=1, Processing=2),
        *_make_claim_steps(3, Closed=1, Misfiled=2, Closed1=3),
    ]
    expected = [
        (day("2024-01-01"), 0, 3, 1, 0, 1, 4, 1),
        (day("2024-02-01"), 1, 0, 0, 1, 0, 0, 2),
    ]
    result_df = run(queries.backlog_roll_forward, log=log)
    assert_same_rows(result_df.drop("insurance_vertical"), expected)


def test_outgoing_transition_probabilities_sum_to_one(run):
    log = _make_claim_steps(1, A=1, A1=2, A2=5, B=5) + _make_claim_steps(2, A=1, B=9)
    expected = [
        (None, "a", "a", 2, 1, 0.5, 2.0, 1),
        (None, "a", "b", 2, 2, 0.5, 4.0, 0),
    ]
    assert_same_rows(run(queries.status_transition_matrix, log=log), expected)


def test_variants_ignore_revisits_and_share_rank_on_ties(run):
    log = (
        _make_claim_steps(1, A=1, B=2, A1=5)
        + _make_claim_steps(2, A=1, B=3)
        + _make_claim_steps(3, B=1, A=2)
        + _make_claim_steps(4, A=1)
    )
    expected = [
        ("a > b", 2, 0.5, 1, 2.5, 3),
        ("b > a", 1, 0.25, 2, 2, 1),
        ("a", 1, 0.25, 2, 1, 0),
    ]
    assert_same_rows(run(queries.workflow_variants, log=log), expected)


def test_delay_outlier_threshold_is_exclusive(run):
    delays = [1, 1, 1, 2, 2, 3, 9, 10]
    log = [
        row
        for claim_number, delay in enumerate(delays)
        for row in _make_claim_steps(claim_number, A=1, B=1 + delay)
    ]
    assert collect_tuples(run(queries.step_delay_outliers, log=log)) == [
        ("C7", 2, None, "b", 10, 8, 1, 3)
    ]


def test_claim_is_stuck_after_more_than_fourteen_idle_days(run):
    log = [step(1, "2024-12-18"), step(2, "2024-12-01"), step(2, "2024-12-17 23:59")]
    log += [
        step(3, "2024-12-10", None),
        step(3, "2025-01-01", "Closed"),
        *_make_claim_steps(4, Closed=1),
    ]
    result_df = run(queries.stuck_claims_worklist, log=log)
    actual_df = result_df.select("claim_id", "idle_days", "age_days", "queue_rank")
    assert_same_rows(actual_df, [("C3", 22, 22, 1), ("C2", 15, 31, 2)])


def test_daily_backlog_counts_claims_by_end_of_day_status(run):
    log = _make_claim_steps(1, A=1, B=1, Closed=3, B1=4) + _make_claim_steps(
        2, B=2, Closed=3
    )
    expected = [
        (day(f"2024-01-0{n}"), None, "b", count)
        for n, count in [(1, 1), (2, 2), (4, 1)]
    ]
    assert_same_rows(run(queries.daily_backlog, log=log * 2), expected)


def test_timeline_orders_status_before_payment_on_timestamp_tie(run):
    payouts = [
        payout(1, "2024-01-02"),
        payout(1, "2024-01-03", amount=-30.0),
        payout(None, None),
    ]
    payouts.append(payout(1, None, status="Failed"))
    result_df = run(
        queries.claim_timeline, [claim(1)], _make_claim_steps(1, Z=2), payouts
    )
    actual_df = result_df.select("event_no", "event_status", "paid_so_far_usd")
    expected = [
        (1, "Failed", 0),
        (2, "Z", 0),
        (3, "Completed", 100),
        (4, "Completed", 70),
    ]
    assert_same_rows(actual_df, expected)
