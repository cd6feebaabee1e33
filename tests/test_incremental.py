"""Test that each incremental load matches a full rebuild and rewrites only the affected data."""

import pyarrow.parquet as pq
import pytest
from claimloom.incremental import queries
from claimloom.incremental.claims import ClaimsTable
from claimloom.incremental.master import MasterTable
from claimloom.incremental.status_facts import StatusFactsTable
from claimloom.plans.facts import fact_claim_status
from claimloom.sources.loads import AppendOnlyTable
from claimloom.sources.tables import (
    AMENDMENTS,
    RAW_CLAIMS,
    RAW_LOG,
    RAW_PAYOUTS,
    read_feeds,
)
from claimloom.sql_checks import load_statement
from tests.rows import claim, payout, step
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    collect_tuples,
    values,
)


@pytest.fixture
def amendments(spark):
    """Return a factory that builds amendments from (id, day, record to upsert or id to delete)."""
    schema = ", ".join(f"{field.name} {field.sql_type}" for field in AMENDMENTS.fields)

    def make_row(amendment_id, day, change):
        payload = (
            ("upsert", *change) if isinstance(change, tuple) else ("delete", change)
        )
        return amendment_id, parse_utc(f"2025-01-{day:02}"), *payload

    return lambda *changes: make_df(
        spark, schema, [make_row(*change) for change in changes]
    )


def test_late_arriving_row_resequences_only_affected_claim(spark, make_feeds, tmp_path):
    loads = {
        1: [
            step(1, "2024-01-10"),
            step(1, "2024-01-20"),
            step(2, "2024-01-10"),
            step(None, None),
        ],
        2: [step(1, "2024-01-15"), step(None, "2024-01-01")],
        3: [],
    }
    ingested_rows = []
    for load_id, rows in loads.items():
        table = StatusFactsTable(spark, str(tmp_path))
        table.add(load_id, make_feeds(log=rows).log)
        ingested_rows += rows
        rebuilt_df = fact_claim_status(make_feeds(log=ingested_rows).log)
        assert_same_rows(table.read().drop("last_load"), rebuilt_df)

    table.add(2, make_feeds(log=loads[2]).log)
    assert_same_rows(table.read().drop("last_load"), rebuilt_df)
    assert dict(collect_tuples(table.read(), "claim_id", "last_load")) == {
        "C1": 2,
        "C2": 1,
        None: 2,
    }


def test_stale_upsert_does_not_restore_deleted_claim(
    spark, make_feeds, amendments, tmp_path
):
    table = ClaimsTable(spark, str(tmp_path))
    table.start(
        make_feeds([claim(1), claim(2), claim(3, "Home"), claim(3), claim(None)]).claims
    )
    table.amend(1, amendments((10, 9, "C1"), (12, 5, claim(2, "Pet")), (13, 5, None)))
    table.amend(
        2, amendments((20, 8, claim(1)), (11, 5, claim(2, "Travel")), (21, 1, claim(4)))
    )

    expected = [("C2", "Pet", 12), ("C3", "Motor", None), ("C4", "Motor", 21)]
    actual_df = table.read().select(
        "claim_id", "insurance_vertical", "last_amendment_id"
    )
    assert_same_rows(actual_df, expected)
    assert_same_rows(table.quarantine.read().select("amendment_id"), [(None,), (13,)])


def test_log_files_are_sorted_by_key_and_zstd_compressed(
    divided_spark, sample_dir, tmp_path
):
    feeds = read_feeds(divided_spark, sample_dir)
    MasterTable(divided_spark, str(tmp_path)).start(feeds)
    log_table = AppendOnlyTable(divided_spark, f"{tmp_path}/log", "claim_id")
    assert_same_rows(log_table.read(), feeds.log.drop("received_at"))
    for file in map(pq.ParquetFile, (tmp_path / "log").rglob("*.parquet")):
        keys = file.read()["claim_id"].drop_null().to_pylist()
        assert keys == sorted(keys)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_scd2_version_closes_on_tracked_attribute_change_or_delete(run):
    changes = [
        (1, 1, claim(1, quote="Q2")),
        (2, 2, claim(1, "Home")),
        (3, 2, claim(1, "Pet")),
    ]
    changes += [(4, 3, ("C1",)), (5, 4, claim(1, "Pet"))]
    days = {n: parse_utc(f"2025-01-0{n}") for n in range(1, 5)}
    rows = [
        (n, days[day], "upsert" if row[1:] else "delete", *row)
        for n, day, row in changes
    ]
    history_df = run(queries.claim_attribute_history, [claim(1)], amendments=rows[::-1])
    actual_df = history_df.select(
        "version_no", "insurance_vertical", "valid_from", "valid_to"
    )
    expected = [(1, "Motor", None, days[2]), (2, "Pet", days[2], days[3])]
    expected.append((3, "Pet", days[4], None))
    assert_same_rows(actual_df, expected)
