"""Test portfolio queries on small synthetic inputs against hand-calculated results."""

from datetime import timedelta
from itertools import product

from claimloom.portfolio import queries
from tests.rows import claim, day, payout, step
from tests.support import assert_same_rows, collect_tuples


def test_cube_distinguishes_subtotals_from_null_groups(run):
    claims = [claim(1), claim(1), claim(2, None)]
    log = [
        step(1, "2024-01-01"),
        step(1, "2024-01-16"),
        step(2, "2024-01-01", "Settled"),
    ]
    cube_df = run(queries.kpi_drilldown_cube, claims, log, [payout(1, "2024-02-01")])
    assert_same_rows(
        cube_df.groupBy("rollup_level").sum("total_claims"), [(n, 3) for n in range(8)]
    )
    expected = [
        (3, "Motor", None, None, 2, 15.0, 0.0, 100.0, 200.0, 2),
        (3, None, None, None, 1, 0.0, 100.0, 0.0, 0.0, 0),
        (7, None, None, None, 3, 10.0, 100 / 3, 200 / 3, 200.0, 2),
    ]
    assert_same_rows(cube_df.where("rollup_level IN (3, 7)"), expected)


def test_funnel_counts_conversions_only_for_stages_reached_in_order(run):
    log = [step(1, "2024-01-01"), step(1, "2024-01-03", "Settled", "Approved")]
    log += [step(2, "2024-01-01", "Settled"), step(2, "2024-01-05", label="Approved")]
    log.append(step(3, None))
    expected = [
        ("Motor", 1, "logged", 4, 3, 2, 50.0, 0.0),
        ("Motor", 2, "approved", 4, 2, 2, 100.0, 3.0),
        ("Motor", 3, "settled", 4, 2, 1, 50.0, 1.0),
        ("Motor", 4, "payment_complete", 4, 0, 0, 0.0, None),
    ]
    assert_same_rows(
        run(queries.milestone_funnel, [claim(n) for n in (1, 2, 3, 4)], log), expected
    )


def test_throughput_fills_missing_months_and_includes_prior_year(run):
    log = [
        step(1, "2023-01-31"),
        step(1, "2023-02-02", "Closed"),
        step(1, "2023-03-01", "Settled"),
    ]
    monthly_df = run(queries.monthly_throughput, log=[*log, step(2, "2024-01-01")] * 2)
    empty_months = [(0, 0, 0, None, None)] * 10
    expected = [
        (1, 0, 1, None, None),
        (0, 1, 0, 2.0, None),
        *empty_months,
        (1, 0, 1, None, 1),
    ]
    assert [
        row[2:] for row in collect_tuples(monthly_df.orderBy("month_start"))
    ] == expected


def test_survival_curve_keeps_open_claims_at_risk_until_censored(run):
    log = [step(number, "2024-12-01") for number in (1, 2, 3)] + [step(4, "2024-12-30")]
    log += [step(1, "2024-12-03", "Closed"), step(2, "2024-12-06", "Declined")]
    log.append(step(3, "2025-01-01", "Closed"))
    expected = [
        (None, 2, 4, 1, 1, 0.75),
        (None, 5, 2, 1, 0, 0.375),
        (None, 31, 1, 0, 1, 0.375),
    ]
    assert_same_rows(run(queries.resolution_survival_curve, log=log), expected)


def test_surge_requires_five_claims_and_four_weeks_of_history(run):
    report_dates = ["2024-01-01"] * 5 + ["2024-01-29"] * 5 + ["2024-01-30"] * 4
    claims = [
        claim(number, reported=reported) for number, reported in enumerate(report_dates)
    ]
    expected = [(5, 0, None, False), (5, 5, 28.0, True), (4, 5, 22.4, False)]
    result_df = run(queries.claim_volume_surges, claims * 2).orderBy("reported_date")
    assert [row[2:] for row in collect_tuples(result_df)] == expected


def test_doc_friction_compares_claims_with_and_without_document_requests(run):
    log = [step(1, "2024-01-01"), step(1, "2024-01-03"), step(2, "2024-01-01")]
    log += [step(2, "2024-01-09", "Settled"), step(3, "2024-01-21")]
    log += [step(3, "2024-01-01", label="Missing receipt")] * 4
    result_df = run(
        queries.doc_friction_impact,
        [claim(n) for n in range(5)],
        log,
        [payout(2, None)],
    )
    expected = [
        ("0", 2, 5.0, 2, 8, 0, 50.0, 50.0),
        ("3+", 1, 20.0, 20, 20, 18, 0.0, 0.0),
    ]
    assert_same_rows(result_df.drop("insurance_vertical"), expected)


def test_handling_is_classified_as_automatic_manual_mixed_or_unknown(run):
    log = [
        step(1, "2024-01-01", kind=" auto"),
        step(1, "2024-01-03", "Unsettled", kind=None),
    ]
    log += [step(2, None, kind="MANUAL")] * 2 + [step(4, "2024-01-01", kind="batch")]
    log += [step(3, "2024-01-01"), step(3, "2024-01-06", kind="Manual")]
    expected = [
        (None, "automatic", 1, 25.0, 0.0, 2.0, 100.0),
        (None, "manual", 1, 25.0, 2.0, None, 0.0),
        (None, "mixed", 1, 25.0, 1.0, 5.0, 0.0),
        (None, "unknown", 1, 25.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(run(queries.automation_effect, log=log), expected)


def test_regression_recovers_exact_coefficients_and_requires_thirty_claims(run):
    claims, log = [], []
    for number, (_, doc_count, action_count) in enumerate(
        product(range(10), range(3), range(2))
    ):
        end_date = day("2024-01-01") + timedelta(
            days=(1 + doc_count) * (1 + action_count) ** 2 - 1
        )
        claims.append(
            claim(number, "Motor" if number < 30 else "Pet" if number < 59 else "Home")
        )
        log += [step(number, "2024-01-01"), step(number, str(end_date))]
        log += [step(number, "2024-01-01", label="document")] * doc_count
        log += [step(number, "2024-01-01", "Action Required")] * action_count
    null_fit = (None,) * 4
    expected = [
        ("Motor", 30, 0.0, 1.0, 2.0, 1.0),
        ("Pet", 29, *null_fit),
        ("Home", 1, *null_fit),
    ]
    assert_same_rows(run(queries.friction_regression, claims, log), expected)


def test_policy_history_includes_only_events_before_report_date(run):
    report_dates = ["2023-01-01", "2024-01-01", "2024-01-01", "2024-01-02", None]
    claims = [
        claim(number, reported=reported) for number, reported in enumerate(report_dates)
    ]
    payouts = [payout(9, "2023-12-31 23:59", amount=0.125), payout(9, "2024-01-01")]
    expected = [("C0", 0, 0, None, 0.0), ("C3", 3, 2, 1, 100.13)]
    expected += [(claim_id, 1, 1, 365, 0.13) for claim_id in ("C1", "C2")]
    result_df = run(
        queries.policy_claim_history, [*claims, claim(7, quote=None)], payouts=payouts
    )
    assert_same_rows(result_df.drop("quote_id", "reported_date"), expected)
