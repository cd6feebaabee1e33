"""Test how batch jobs write, retain and overwrite output. Any malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from claimloom.jobs import publish, queries
from claimloom.sources.feeds import ALL_FEEDS
from claimloom.sources.storage import materialize
from claimloom.sql_checks import load_statement
from tests.rows import claim, payout, step
from tests.support import (
    assert_same_rows,
    collect_tuples,
    values,
)

RAW_TABLES = [feed.table for feed in ALL_FEEDS]
MASTER_UPSTREAM_TABLES = [
    "fact_claim",
    "fact_claim_status",
    "fact_claim_payout",
    "agg_logs",
    "agg_payout",
]


def _file_mtimes(directory, pattern="*.parquet"):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def test_spotcheck_views_contain_only_latest_selection(spark, run):
    claims = [claim(1), claim(2)]
    log = [step(1, None), *[step(2, "2024-01-01")] * 2, step(2, None)]
    run(queries.spotcheck_layers, claims, log, requests=[(1, "C1", "R1")])
    requests = [(2, "C1", "R1"), (1, "C2", None)]
    summary_df = run(queries.spotcheck_layers, claims, log, requests=requests)
    counts = {row[:2]: row[2:] for row in collect_tuples(summary_df)}
    assert len(counts) == 114
    assert counts["raw_claim_logs", "transitiondate"] == (3, 1, 1)
    assert counts["fact_claim_status", "step_sequence"] == (3, 0, 3)
    assert counts["agg_payout", "total_payouts"] == (0, 0, 0)
    assert values(spark.sql("SELECT * FROM int_claim_master"), "claim_id") == [
        "C2",
        "C2",
    ]


def test_spotcheck_list_filters_ids_and_references_independently(run):
    claims = [claim(n) for n in (1, 2, 3)]
    payouts = [payout(n, None) for n in (1, 2, 3)]
    requests = [(1, "C1", None), (2, "C2", "R1"), (3, "C2", "R3"), (4, "unknown", "R1")]
    master_df = run(
        queries.spotcheck_claim_list, claims, payouts=payouts, requests=requests
    )
    assert dict(
        collect_tuples(master_df, "claim_id", "fin_total_payout_amount_usd")
    ) == {"C1": 100, "C2": 0}
    assert master_df.count() == 2


def test_master_changes_include_only_added_and_changed_claims(spark, run, tmp_path):
    claims = [
        claim(1),
        claim(2),
        claim(3, reported="2024-06-30"),
        claim(4, reported="2024-07-01"),
    ]
    payouts = [payout(number, "2024-02-01") for number in (1, 2)]
    late_amounts = {1: 0.00005, 2: 5.0}
    payouts += [
        payout(n, "2024-02-01", amount=late_amounts[n], received="2024-06-01")
        for n in late_amounts
    ]
    changes_df = run(
        queries.claim_master_changes, claims, [], payouts, output_dir=str(tmp_path)
    )
    changed_row = (
        "C2",
        "changed",
        "fin_total_payout_amount_usd",
        None,
        None,
        100.0,
        105.0,
    )
    assert_same_rows(
        changes_df, [changed_row, ("C3", "added", None, None, None, None, 0.0)]
    )
    stored_df = spark.read.parquet(f"{tmp_path}/claim_master_changes")
    assert sorted(values(stored_df, "claim_reference")) == ["R2", "R3"]
    equal_cutoffs = (date(2024, 7, 1),) * 2
    assert (
        run(
            queries.claim_master_changes, claims, [], payouts, cutoffs=equal_cutoffs
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("renames", "vertical"), [(0, "Motor"), (1, "Pet"), (2, "Pet")]
)
def test_republish_month_is_atomic_on_crash(
    spark, make_feeds, tmp_path, monkeypatch, renames, vertical
):
    publish.publish_master(make_feeds([claim(1)]), str(tmp_path))
    allowed_renames = iter([publish.rename] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(publish, "rename", lambda *paths: next(allowed_renames)(*paths))
        publish.republish_month(make_feeds([claim(1, "Pet")]), str(tmp_path), "2024-01")
    assert values(
        publish.read_published(spark, str(tmp_path)), "insurance_vertical"
    ) == [vertical]
