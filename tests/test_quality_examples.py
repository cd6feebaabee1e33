"""Test data quality audits on synthetic rows and malformed lines against hand-calculated results."""

from hashlib import sha256

from claimloom.quality import queries
from claimloom.sources.feeds import PAYOUTS
from tests.rows import claim, day, payout, step
from tests.support import assert_same_rows, parse_utc, collect_tuples


def _payout_file(file_name, *raw_lines):
    return [
        (n, PAYOUTS.name, file_name, n, text) for n, text in enumerate(raw_lines, 1)
    ]


def test_column_profile_handles_strings_dates_and_empty_tables(run):
    claims = [
        claim(1, "é書"),
        claim(1, " "),
        claim(2, " ", "2023-05-05"),
        claim(3, None, None),
    ]
    profile = {
        row[:2]: row[2:]
        for row in collect_tuples(run(queries.raw_column_profile, claims))
    }
    assert len(profile) == 22
    assert profile["raw_claims", "insurancevertical"] == (4, 1, 2, 2, 2, 2, None, None)
    date_range = day("2023-05-05"), day("2024-01-10")
    assert profile["raw_claims", "reporteddate"] == (
        4,
        1,
        2,
        2,
        None,
        None,
        *date_range,
    )
    assert profile["raw_claim_logs", "claimid"] == (0, 0, 0, 0, 0, None, None, None)


def test_file_audit_counts_each_line_as_skipped_quarantined_or_accepted(run):
    raw_lines = [
        ",".join(PAYOUTS.headers).upper(),
        "  ",
        'R,"open',
        "R,Q,,P,Done,1",
        *["R,Q,n/a"] * 2,
    ]
    lines = _payout_file("a.csv", *raw_lines) + _payout_file("b.csv", "other,header")
    expected = [
        ("a.csv", True, 6, 2, 1, 3, 2, 2, 1),
        ("b.csv", False, 1, 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        run(queries.extract_file_audit, lines=lines).drop("feed"), expected
    )


def test_single_invalid_value_causes_schema_drift_to_string(run):
    raw_lines = [
        "header",
        "1,,2024-01-01,2024-01-01,Done,2.5",
        "2,,2024-01-02,2024-01-01 10:00:00,,x",
    ]
    result_df = run(
        queries.extract_schema_drift, lines=_payout_file("a.csv", *raw_lines)
    )
    assert [row[3:] for row in collect_tuples(result_df.orderBy("field_no"))] == [
        (2, "double", "string", True),
        (0, "empty", "string", False),
        (2, "date", "timestamp", True),
        (2, "timestamp", "string", True),
        (1, "string", "string", False),
        (2, "string", "double", True),
    ]


def test_key_integrity_audit_counts_each_violation_type(run):
    claims = [claim(1), claim(1), claim(2, quote="Q2"), ("twin", "R2"), claim(None)]
    log = [step(1, None), ("C1", "R2"), ("C1", None), step(9, None), step(None, None)]
    payouts = [payout(1, None), payout(2, None), payout(9, None, "P9")]
    audit_rows = collect_tuples(run(queries.key_integrity_audit, claims, log, payouts))
    assert {check_name: counts for check_name, *counts in audit_rows} == {
        "claim_id_null": [5, 1],
        "claim_id_repeated": [5, 2],
        "reference_shared": [5, 2],
        "claim_without_log": [5, 3],
        "log_without_claim": [5, 2],
        "log_reference_mismatch": [5, 1],
        "payout_without_claim": [3, 1],
        "payout_quote_mismatch": [3, 1],
        "payment_shared": [3, 2],
    }


def test_join_fanout_from_duplicate_claims_and_tied_steps_inflates_payouts(run):
    claims = [claim(1), claim(1), claim(None)]
    log = [step(1, "2024-01-01")] * 3
    result_df = run(queries.master_fanout_audit, claims, log, [payout(1, None)])
    assert collect_tuples(result_df) == [("Motor", 3, 1, 7, 1, 600.0, 100.0)]


def test_date_exceptions_use_inclusive_cover_dates_and_emit_one_row_per_violation(run):
    claims = [
        claim(1, reported="2024-12-31", loss="2024-01-01"),
        claim(2, reported="2025-01-02", loss="2023-12-31"),
        claim(3, reported="2024-01-04", cover=(None, None)),
        claim(4, reported=None, loss=None, cover=("2024-01-04", "2024-01-01")),
    ]
    expected = [("C2", "report_after_cover", 2), ("C2", "loss_before_cover", 1)]
    expected += [("C3", "date_missing", None), ("C3", "loss_after_report", 1)]
    expected += [("C4", "date_missing", None), ("C4", "policy_reversed", 3)]
    result_df = run(queries.claim_date_exceptions, claims)
    assert_same_rows(result_df.select("claim_id", "rule_name", "days_off"), expected)


def test_losses_within_three_days_on_same_policy_are_duplicate_candidates(run):
    claims = [
        claim(1),
        claim(2, loss="2024-01-08", kind=" THEFT"),
        claim(3, loss="2024-01-12"),
    ]
    claims += [claim(4, reported=None, loss="2024-01-12"), claim(5, quote="Q2")]
    log = [step(1, None, "Duplicate Complaint")]
    result_df = run(queries.duplicate_claim_candidates, claims * 2, log)
    assert_same_rows(
        result_df, [("C2", "C1", "Q1", 3, True), ("C3", "C4", "Q1", 0, False)]
    )


def test_status_log_dedup_key_excludes_arrival_time(run):
    log = [
        step(None, None),
        step(None, None, received="2024-02-01"),
        step(None, None, label=""),
    ]
    first_arrival = parse_utc("2024-01-01")
    expected = [
        (None, 2, first_arrival, parse_utc("2024-02-01")),
        ("", 1, first_arrival, first_arrival),
    ]
    assert_same_rows(
        [row[5:] for row in collect_tuples(run(queries.status_log_dedup, log=log))],
        expected,
    )


def test_vocabulary_audit_exposes_false_positive_keyword_matches(run):
    log = [step(n, f"2024-01-0{n}", "Unsettled", "Not approved") for n in (1, 1, 2)]
    log += [
        step(None, None, "CLOSED", "Unpaid"),
        step(1, None, "action required", "Missing"),
    ]
    ts_range = parse_utc("2024-01-01"), parse_utc("2024-01-02")
    expected = [
        ("Unsettled", 3, 2, *ts_range, "unknown", True, True, False, False, False),
        ("CLOSED", 1, 0, None, None, "terminal", False, False, True, False, False),
        (
            "action required",
            1,
            1,
            None,
            None,
            "active",
            False,
            False,
            False,
            True,
            True,
        ),
    ]
    assert_same_rows(
        run(queries.status_vocabulary_audit, log=log).drop("status_label"), expected
    )


def test_late_arrival_cutoff_is_start_of_next_month(run):
    log = [
        step(1, "2024-01-24", received=arrival)
        for arrival in ("2024-01-30", "2024-01-31")
    ]
    payouts = [
        payout(1, "2024-01-31", received=arrival)
        for arrival in ("2024-01-29", "2024-02-01")
    ]
    expected = [
        ("claim_logs", 2, 2, 1, 7, None, None),
        ("claim_payouts", 2, 1, 0, 1, 200.0, 100.0),
    ]
    result_df = run(queries.late_arrival_restatement, log=log, payouts=payouts)
    assert_same_rows(result_df.drop("event_month"), expected)


def test_status_reconciliation_accepts_any_step_tied_for_latest(run):
    claims = [claim(1), claim(2), claim(2), claim(3), ("C4",)]
    log = [
        step(1, "2024-01-02", " OPEN"),
        step(1, "2024-01-02"),
        step(2, "2024-01-01", "Open"),
    ]
    log += [
        step(2, "2024-01-02", "Closed"),
        step(3, None, "Open"),
        step(4, "2024-01-02", None),
    ]
    expected = [
        ("C2", "Open", "differs", "Closed", parse_utc("2024-01-02")),
        ("C3", "Open", "no_log", None, None),
        ("C4", None, "status_missing", None, parse_utc("2024-01-02")),
    ]
    assert_same_rows(run(queries.claim_status_reconciliation, claims, log), expected)


def test_payout_reconciliation_reports_first_matching_finding_per_claim(run):
    log = [step(n, "2024-01-02", "Settled") for n in (1, 3, 4)]
    log.append(step(3, None, "Payment Complete"))
    payouts = [payout(1, None), payout(2, None), payout(4, None, status="Failed")]
    claims = [claim(n) for n in range(1, 6)]
    settled_ts = parse_utc("2024-01-02")
    expected = [
        ("C2", "R2", "Motor", "paid_not_settled", None, 1, 100.0),
        ("C3", "R3", "Motor", "logged_paid_no_payout", settled_ts, 0, 0.0),
        ("C4", "R4", "Motor", "settled_no_payout", settled_ts, 1, 0.0),
    ]
    assert_same_rows(
        run(queries.settlement_payout_reconciliation, claims, log, payouts), expected
    )


def test_spotcheck_samples_two_percent_per_stratum_rounded_up(run):
    sample_df = run(
        queries.spotcheck_sample,
        [claim(n) for n in range(52)] * 2,
        [],
        [payout(51, None)],
    )
    first, second, *_ = sorted(
        range(51), key=lambda n: sha256(b"2025-01:C%d" % n).digest()
    )
    expected = [(f"C{first}", False, 1, 51, 25.5), (f"C{second}", False, 2, 51, 25.5)]
    expected.append(("C51", True, 1, 1, 1.0))
    assert_same_rows(sample_df.drop("claim_reference", "insurance_vertical"), expected)
