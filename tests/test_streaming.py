"""Test streaming jobs with late-arriving data, restarts and batch replay after a crash."""

from datetime import date
from pathlib import Path

import pytest

from claimloom.sources.feeds import PAYOUTS
from claimloom.sources.tables import EXTRACT_LINES, RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS
from claimloom.sql_checks import load_statement
from claimloom.streaming.dashboard import SummaryDashboard
from claimloom.streaming.ingest import ExtractIngest
from claimloom.streaming.per_claim import ClaimMetrics, LatestStatus, PayoutTotals
from claimloom.streaming.settlements import SettlementPayments
from claimloom.streaming.stalls import StallAlerts
from claimloom.streaming.volume import TransitionVolume
from tests.rows import claim, payout, step
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands rows and runs a new job instance, replaying the last batch first."""
    landing_dir = str(tmp_path / "landing")
    job_dir = tmp_path / "job"

    def run_job(job_class, *job_args, log=(), payouts=(), lines=()):
        # Simulate a crash after the last batch was written but before its checkpoint commit.
        for commits_dir in job_dir.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                Path(commits_dir, name).unlink()
        job = job_class(spark, str(job_dir), *job_args)
        for table in job.inputs:
            schema = ", ".join(
                f"{field.name} {field.sql_type}" for field in table.fields
            )
            rows = {RAW_LOG: log, RAW_PAYOUTS: payouts, EXTRACT_LINES: lines}[table]
            table.append(make_df(spark, schema, rows).coalesce(1), landing_dir)
        job.run(landing_dir)
        return job

    return run_job


def test_late_row_does_not_revert_latest_status(deliver):
    deliver(
        LatestStatus, log=[step(1, "2024-01-20", "Closed"), step(2, "2024-01-20", "A")]
    )
    late_rows = [step(1, "2024-01-10"), step(2, "2024-01-20", "B"), step(3, None)]
    job = deliver(LatestStatus, log=late_rows)
    result_df = job.read().select("claim_id", "status_category", "is_terminal")
    assert_same_rows(result_df, [("C1", "Closed", True), ("C2", "B", False)])


def test_late_row_backdates_milestone_and_duplicate_steps_are_counted(deliver):
    settled_step = step(1, "2024-01-20", "Settled")
    deliver(ClaimMetrics, log=[settled_step, step(None, "2024-01-01")])
    job = deliver(
        ClaimMetrics,
        log=[settled_step, step(1, "2024-01-10", "Settled"), step(1, None)],
    )
    [metrics] = collect_dicts(job.read())
    assert metrics["reached_settled_flag_first_ts"] == parse_utc("2024-01-10")
    assert (metrics["total_steps_count"], metrics["avg_gap_days"]) == (4, 5.0)


def test_redelivered_payouts_are_deduplicated(deliver):
    paid = payout(1, "2024-01-10")
    undated = payout(1, None, None, amount=-30.0)
    deliver(
        PayoutTotals,
        payouts=[paid, paid, undated, payout(1, "2024-01-11", "P2", "", 0.0)],
    )
    second_batch = [
        paid,
        undated,
        payout(1, "2024-01-11", "P2", "", -0.0),
        payout(None, "2024-01-01"),
    ]
    job = deliver(PayoutTotals, payouts=second_batch)
    assert collect_tuples(job.read()) == [("R1", 3, 2, 70.0, parse_utc("2024-01-10"))]


def test_rows_count_in_seven_sliding_windows_only_within_allowed_lateness(deliver):
    at_lateness_limit = step(
        1, "2024-01-10 12:00", "A", "Missing", received="2024-01-24 12:00"
    )
    past_lateness_limit = step(
        2, "2024-01-10 12:00", "A", received="2024-01-24 12:00:01"
    )
    deliver(TransitionVolume, log=[at_lateness_limit, past_lateness_limit])
    job = deliver(TransitionVolume, log=[step(None, "2024-01-10", "a"), step(3, None)])
    assert_same_rows(
        job.read(),
        [(parse_utc(f"2024-01-{day:02}"), "a", 2, 1) for day in range(4, 11)],
    )
    assert_same_rows(job.read_set_aside(), [past_lateness_limit, step(3, None)])


def test_stall_alerts_fire_without_new_data_and_are_corrected_by_late_rows(deliver):
    log = [step(1, "2024-01-01"), step(1, "2024-01-25"), step(2, "2024-01-01")]
    job = deliver(StallAlerts, log=log)
    columns = ("claim_id", "alert_date", "resumed_ts", "idle_days")
    alert_date = date(2024, 1, 16)
    assert job.read(date(2024, 1, 15)).isEmpty()
    assert_same_rows(
        job.read(alert_date).select(*columns),
        [("C1", alert_date, None, 15), ("C2", alert_date, None, 15)],
    )

    job = deliver(
        StallAlerts, log=[step(1, "2024-01-12"), step(2, "2024-01-20", "Closed")]
    )
    assert collect_tuples(job.read(date(2024, 2, 1)), *columns) == [
        ("C2", alert_date, parse_utc("2024-01-20"), 19)
    ]


def test_settlements_join_payments_regardless_of_arrival_order(deliver):
    settlements = [step(n, "2024-01-10 12:00", "Settled") for n in (1, 2, 3)]
    at_window_end = payout(2, "2024-01-24 12:00")
    deliver(
        SettlementPayments,
        log=settlements[:1],
        payouts=[payout(1, "2024-01-20"), at_window_end],
    )
    earlier_payouts = [
        payout(1, "2024-01-10 12:00", payment_ref) for payment_ref in (None, "P9", "P5")
    ]
    outside_window = [
        payout(3, "2024-01-24 12:00:01"),
        payout(3, "2024-01-10 11:59:59"),
    ]
    job = deliver(
        SettlementPayments, log=settlements, payouts=earlier_payouts + outside_window
    )
    result_df = job.read().select("claim_reference", "payment_reference", "lag_days")
    assert_same_rows(result_df, [("R1", "P5", 0), ("R2", "P1", 14), ("R3", None, None)])


def test_newer_step_replaces_claim_contribution_to_summary(deliver, make_feeds):
    claims_df = make_feeds([claim(1), claim(2)]).claims
    columns = ("total_claims", "claims_stuck_14days", "total_payout_usd")
    log = [step(1, "2024-01-01"), step(1, "2024-02-01"), step(1, "2024-02-01")]
    job = deliver(
        SummaryDashboard, claims_df, log=log, payouts=[payout(1, "2024-02-01")]
    )
    assert collect_tuples(job.read(), *columns) == [(3, 1, 200.0)]
    job = deliver(SummaryDashboard, claims_df, log=[step(1, "2024-02-02")])
    assert collect_tuples(job.read(), *columns) == [(2, 0, 100.0)]


def test_delivered_lines_are_ingested_exactly_once(deliver):
    # The malformed lines are synthetic test data.
    raw_lines = [
        ",".join(PAYOUTS.headers),
        "R1,Q1,n/a,P1,Completed,tbc",
        'R2,"open',
        "R1,Q1",
    ]

    def make_file_rows(name, id_offset):
        return [
            (id_offset + n, PAYOUTS.name, name, n, text)
            for n, text in enumerate(raw_lines, 1)
        ]

    deliver(ExtractIngest, lines=make_file_rows("monday.csv", 0))
    job = deliver(
        ExtractIngest,
        lines=[*make_file_rows("tuesday.csv", 10), (99, "other", "x.csv", 2, "a")],
    )
    assert collect_tuples(job.read()) == [(PAYOUTS.name, 2, 4, 2, 4, 1)]
    quarantined_df = job.quarantine.read().select("file_name", "line_no", "line_text")
    assert_same_rows(
        quarantined_df,
        [(name, 3, raw_lines[2]) for name in ("monday.csv", "tuesday.csv")],
    )


def _files_per_folder(spark, job_class, sample_dir, tmp_path):
    """Process the full log in one batch and return the Parquet file count per output partition."""
    landing_dir = str(tmp_path / "landing")
    job_dir = tmp_path / "job"
    RAW_LOG.append(RAW_LOG.read(spark, sample_dir), landing_dir)
    job_class(spark, str(job_dir)).run(landing_dir)
    return [
        len(list(partition.glob("*.parquet")))
        for partition in job_dir.glob("table/*/load-*/slots=*")
    ]


def test_latest_status_batch_writes_one_file_per_partition(
    divided_spark, sample_dir, tmp_path
):
    assert (
        _files_per_folder(divided_spark, LatestStatus, sample_dir, tmp_path) == [1] * 16
    )


def test_claim_metrics_file_count_does_not_grow_with_task_count(
    divided_spark, sample_dir, tmp_path
):
    assert (
        _files_per_folder(divided_spark, ClaimMetrics, sample_dir, tmp_path) == [1] * 16
    )
