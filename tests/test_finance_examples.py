"""Test the finance reports on small synthetic inputs with hand-computed expected results."""

import math

from claimloom.finance import queries
from tests.rows import claim, day, payout, step
from tests.support import assert_same_rows, parse_utc, collect_by_key

# Three loss quarters. Cumulative paid doubles then grows 10% for the first; triples for the second.
LOSSES = [
    claim(1, loss="2024-04-01"),
    claim(2, loss="2024-09-30"),
    claim(3, loss="2024-10-01"),
]
DEVELOPMENT = [
    *(payout(1, ts) for ts in ("2024-04-01", "2024-07-01")),
    payout(1, "2024-12-31 23:59:59", amount=20.0),
    *(payout(2, ts) for ts in ("2024-07-01", "2024-10-01", "2024-10-01")),
    payout(3, "2024-11-01", amount=40.0),
]


def test_same_amount_within_seven_days_is_flagged_as_duplicate(run):
    payouts = [
        *[payout(1, "2024-01-01", "first"), payout(1, "2024-01-03", "first")],
        *[payout(1, "2024-01-08 23:59", "day 7"), payout(1, "2024-01-16", "day 8")],
        *[
            payout(1, "2024-01-02", "other", amount=100.01),
            payout(1, "2024-01-02", "x", "Failed"),
        ],
        *[payout(2, "2024-01-02", "b"), payout(2, "2024-01-02", "a")],
        *[payout(3, "2024-01-02", reference, amount=0.0) for reference in "ab"],
    ]
    expected = [
        ("R1", "day 7", 100.0, parse_utc("2024-01-08 23:59"), "first", 7),
        ("R2", "b", 100.0, parse_utc("2024-01-02"), "a", 0),
    ]
    assert_same_rows(run(queries.duplicate_payouts, payouts=payouts), expected)


def test_completed_payout_recovers_all_failures_at_or_before_it(run):
    failures = [
        (1, "2024-01-10"),
        (1, "2024-01-10"),
        (1, "2024-01-15"),
        (2, "2024-02-01"),
    ]
    payouts = [payout(*failure, status="Failed") for failure in failures]
    payouts += [payout(1, "2024-01-15", "P2"), payout(2, "2024-01-31")]
    expected = [
        ("Motor", day("2024-01-01"), 2, 2, 1, 2.5, 5),
        (None, day("2024-02-01"), 1, 0, 1, None, None),
    ]
    assert_same_rows(
        run(queries.failed_payment_recovery, [claim(1)], payouts=payouts), expected
    )


def test_status_at_payout_uses_latest_step_at_or_before_payout(run):
    log = [step(1, "2024-01-10", "Processing"), step(1, "2024-01-20", "Settled")]
    log += [step(1, "2024-01-20", "Withdrawn"), step(1, "2024-01-21", "Closed")]
    payouts = [payout(1, ts) for ts in (None, "2024-01-09", "2024-01-19", "2024-01-20")]
    result_df = run(queries.status_at_payout, log=log, payouts=payouts)
    actual_df = result_df.select(
        "payment_sequence", "status_category", "paid_before_settled"
    )
    expected = [
        (1, None, True),
        (2, None, True),
        (3, "Processing", True),
        (4, "Withdrawn", False),
    ]
    assert_same_rows(actual_df, expected)


def test_time_to_first_payout_includes_negative_durations(run):
    log = [step(1, "2024-01-12", "Settled"), step(2, "2024-01-25", "Settled")]
    payouts = [payout(1, "2024-01-14"), payout(2, "2024-01-20")]
    payouts.append(payout(2, "2024-01-17", status="Pending"))
    result_df = run(
        queries.time_to_first_payout, [claim(1), claim(2), claim(3)], log, payouts
    )
    expected = [("reported", 2, 0, 7.0, 4, 10), ("first_attempt", 2, 0, 1.5, 0, 3)]
    expected += [(start, 2, 1, -1.5, -5, 2) for start in ("claim_start", "settled")]
    assert_same_rows(result_df.drop("insurance_vertical"), expected)


def test_cashflow_rolling_30_day_and_year_to_date_totals(run):
    payouts = [payout(1, "2023-12-31", amount=10.125)] * 2 + [
        payout(1, "2024-01-01", amount=-4.0)
    ]
    payouts += [payout(2, "2024-01-30"), payout(1, "2024-03-01", amount=math.inf)]
    result_df = run(queries.daily_payout_cashflow, [claim(1)], payouts=payouts)
    rows_by_date = collect_by_key(
        result_df.where("insurance_vertical = 'Motor'"), "payout_date"
    )
    metrics = {str(date): tuple(row.values())[2:] for date, row in rows_by_date.items()}
    assert len(metrics) == 31
    assert metrics["2023-12-31"] == (1, 10.13, 10.13, 10.13)
    assert metrics["2024-01-29"] == (0, 0.0, 6.13, -4.0)
    assert metrics["2024-01-30"] == (0, 0.0, -4.0, -4.0)


def test_largest_claim_share_denominator_includes_claims_beyond_limit(run):
    amounts = [
        (1, 25.0),
        (1, 25.0),
        (3, 20.0),
        (2, 20.0),
        (4, 10.0),
        (5, 7.0),
        (5, -7.0),
    ]
    payouts = [payout(number, None, amount=amount) for number, amount in amounts]
    expected = [(None, 1, "R1", 50.0, 50.0, 50.0), (None, 2, "R2", 20.0, 20.0, 70.0)]
    assert_same_rows(
        run(queries.largest_paid_claims, payouts=payouts, limit=2), expected
    )


def test_development_triangle_spans_loss_quarter_to_valuation_date(run):
    claims = [*LOSSES, claim(4, loss="1970-01-01"), claim(5, "Pet", loss="2024-08-01")]
    excluded = [
        payout(1, "2024-03-31"),
        payout(1, "2025-01-01"),
        payout(4, "2024-05-01"),
    ]
    payouts = [*DEVELOPMENT, *excluded, payout(5, "2024-10-01")]
    q2, q3, q4 = map(day, ("2024-04-01", "2024-07-01", "2024-10-01"))
    motor = [(q2, 0, 100, 100), (q2, 1, 100, 200), (q2, 2, 20, 220)]
    motor += [(q3, 0, 100, 100), (q3, 1, 200, 300), (q4, 0, 40, 40)]
    pet = [("Pet", q3, 0, 0, 0), ("Pet", q3, 1, 100, 100)]
    result_df = run(queries.paid_development_triangle, claims, payouts=payouts)
    assert_same_rows(result_df, [("Motor", *cell) for cell in motor] + pet)


def test_chain_ladder_reserves_use_volume_weighted_factors(run):
    expected = [
        ("Motor", day("2024-04-01"), 2, 220, 1.0, 220, 0),
        ("Motor", day("2024-07-01"), 1, 300, 1.1, 330, 30),
        ("Motor", day("2024-10-01"), 0, 40, 2.5 * 1.1, 110, 70),
    ]
    assert_same_rows(
        run(queries.chain_ladder_reserves, LOSSES, payouts=DEVELOPMENT), expected
    )


def test_prior_reserve_excludes_late_arriving_payments(run):
    claims = [claim(1, loss="2023-07-01"), claim(2, loss="2023-10-01")]
    payouts = [
        payout(1, "2023-07-02"),
        payout(1, "2023-10-02"),
        payout(2, "2023-10-02"),
    ]
    payouts.append(payout(2, "2023-12-31", amount=30.0, received="2024-01-01"))
    expected = [(day("2023-07-01"), 0, 0, 0, 0), (day("2023-10-01"), 100, 30, 0, 70)]
    result_df = run(queries.reserve_runoff, claims, payouts=payouts)
    assert_same_rows(result_df.drop("insurance_vertical"), expected)


def test_unreported_claims_estimate_uses_prior_quarter_reporting_lag(run):
    dates = [("2024-07-02", "2024-07-01")] * 2 + [("2024-12-31", "2024-07-01")]
    dates += [("2024-10-02", "2024-10-01")] * 4 + [("2025-01-01", "2024-10-01")]
    claims = [claim(number, "Motor", *pair) for number, pair in enumerate(dates)]
    expected = [
        ("Motor", day("2024-07-01"), 3, 1.0, 0),
        ("Motor", day("2024-10-01"), 4, 1.5, 2),
    ]
    assert_same_rows(run(queries.unreported_claims_estimate, claims), expected)
