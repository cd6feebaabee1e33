"""Tests for CSV files, deliveries, persisted tables and work folders. All data is synthetic."""

import math
from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom.sources import deliveries, storage
from claimloom.sources.loads import KeyedTable, AppendOnlyTable
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    settings,
    collect_tuples,
    values,
)

TEXTS = [
    "",
    None,
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "#hash",
    "null",
]
TEXTS += [
    "é書😀",
    "two\nlines",
    "return\rinside",
    "windows\r\nbreak",
    "\ttab",
    "x" * 100_000,
]
KEYED_SCHEMA = "key string, value int"
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.files.openCostInBytes": 0,
}


def test_line_numbers_are_preserved_across_file_splits(either_spark, tmp_path):
    line_counts = {
        ("claims", "a.csv"): 400,
        ("claims", "b.csv"): 3,
        ("claim_payouts", "a.csv"): 5,
    }
    for (feed, name), count in line_counts.items():
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / name).write_text(
            "".join(f"line {n + 1}\n" for n in range(count))
        )
    with settings(either_spark, SMALL_SPLITS):
        lines_df = deliveries.read_delivered_lines(either_spark, str(tmp_path))
    expected = [
        (*file, n, f"line {n}")
        for file in line_counts
        for n in range(1, line_counts[file] + 1)
    ]
    assert_same_rows(lines_df.drop("line_id"), expected)
    assert len(set(values(lines_df, "line_id"))) == len(expected)


def test_materialize_writes_to_shared_folder(spark):
    [file_path] = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(storage.SHARED_FOLDER_SETTING) in file_path


def test_work_scope_cleans_up_only_its_own_folders(spark):
    before_dir = storage.create_work_folder(spark)
    with storage.work_scope():
        outer_dir = storage.create_work_folder(spark)
        with storage.work_scope():
            inner_dirs = storage.run_concurrently(
                spark, {"thread": lambda: storage.create_work_folder(spark)}
            )
        assert Path(outer_dir).exists() and not Path(inner_dirs["thread"]).exists()
    after_dir = storage.create_work_folder(spark)
    assert [Path(folder).exists() for folder in (before_dir, outer_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_create_work_folder_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.create_work_folder(spark)


def test_append_is_idempotent_and_only_committed_loads_are_visible(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(1, spark.range(2))
    table.append(1, spark.range(50))
    table.append(2, spark.range(10, 13))
    # Simulate a crash after writing the second load but before writing its commit marker.
    Path(tmp_path, "_complete", "2").unlink()
    assert sorted(values(table.read(), "id")) == [0, 1]
    table.append(2, spark.range(20, 21))
    assert sorted(values(table.read(), "id")) == [0, 1, 20]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    either_spark, tmp_path
):
    loads = [
        {"a": [1, 1], "b": [2], None: [3], "busy": list(range(60))},
        {"a": [4], None: [5, 6]},
        {"b": [], "c": [7]},
        {"b": [8], None: [], "unknown": []},
    ]
    expected = {}
    for load_id, changes in enumerate(loads):
        table = KeyedTable(either_spark, str(tmp_path), "key", compact_every=2)
        rows = [(key, value) for key in changes for value in changes[key]]
        cleared_keys = [(key,) for key in changes]
        table.replace(
            load_id,
            make_df(either_spark, KEYED_SCHEMA, rows),
            make_df(either_spark, KEYED_SCHEMA, cleared_keys),
        )
        expected |= {
            key: [(key, value, load_id) for value in changes[key]] for key in changes
        }
        assert_same_rows(table.read(with_load=True), sum(expected.values(), []))
    lookup_keys_df = make_df(
        either_spark, KEYED_SCHEMA, [("a",), ("a",), ("b",), (None,)]
    )
    assert sorted(collect_tuples(table.read(only=lookup_keys_df))) == [
        ("a", 4),
        ("b", 8),
    ]


def test_keyed_table_rejects_out_of_order_loads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(5, spark.range(1))
    with pytest.raises(ValueError, match="after load 5"):
        table.replace(4, spark.range(1))


def test_keyed_table_merges_small_changes_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", compact_every=2)
    table.replace(1, spark.range(20_000).withColumn("value", F.xxhash64("id")))
    for load_id in (2, 3, 4):
        updates_df = make_df(
            spark, "id long, value long", [(0, load_id), (load_id, load_id)]
        )
        table.replace(
            load_id, updates_df, cleared=spark.range(load_id + 3, load_id + 4)
        )
    assert AppendOnlyTable(spark, f"{tmp_path}/snapshots").loads() == [1]
    result_df = table.read().where("id < 8 AND id != 1")
    assert_same_rows(result_df, [(0, 4), (2, 2), (3, 3), (4, 4)])
    assert collect_tuples(table.read(only=spark.range(1), after=2)) == [(0, 2)]
