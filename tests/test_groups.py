"""Test that skew-aware windows match standard windows while splitting hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lead, LastNonNull, RowNumber, Lag, RunningSum
from claimloom.operators.skew import ROWS_PER_TASK_SETTING, HotKeys, find_hot_keys
from tests.support import assert_same_rows, make_df, settings, collect_tuples, values

SCHEMA = "key string, time int, amount int, note string"
HOT_KEY_CHOICES = {
    "none hot": HotKeys("key"),
    "busy keys hot": HotKeys("key", {"busy": 7, None: 3}),
    "wrong keys hot": HotKeys("key", {"k1": 8, "absent": 2}),
}


@pytest.fixture(scope="module")
def events():
    rng = random.Random(5)
    keys = ["busy"] * 120 + [None] * 60 + [f"k{rng.randrange(30)}" for _ in range(120)]
    times = rng.sample(range(1000), len(keys))
    notes = [rng.choice([None] * 30 + ["a", "b", ""]) for _ in keys]
    return [
        (key, t, rng.randrange(-5, 50), note)
        for key, t, note in zip(keys, times, notes)
    ]


def _sorted_events_per_key(events, descending=False):
    for key in {event[0] for event in events}:
        key_events = [event for event in events if event[0] == key]
        yield sorted(key_events, key=lambda event: event[1], reverse=descending)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("hot", HOT_KEY_CHOICES)
def test_window_measures_match_python_reference(spark, events, hot, descending):
    expected = []
    for history in _sorted_events_per_key(events, descending):
        notes = [note for *_, note in history]
        running_sums = accumulate(amount for _, _, amount, _ in history)
        filled_notes = accumulate(
            notes, lambda acc, note: acc if note is None else note
        )
        measures = zip(
            range(1, 1000),
            [None, *notes],
            [*notes[1:], None],
            running_sums,
            filled_notes,
        )
        expected += [
            (*event, *row_measures, len(history))
            for event, row_measures in zip(history, measures)
        ]

    order_by = [F.desc("time") if descending else "time"]
    groups = SkewAwareGroups.of(
        make_df(spark, SCHEMA, events), "key", order_by, HOT_KEY_CHOICES[hot]
    )
    windowed_groups = groups.with_measures(
        position=RowNumber(),
        previous=Lag("note"),
        following=Lead("note"),
        so_far=RunningSum("amount"),
        known=LastNonNull("note"),
    )
    assert_same_rows(windowed_groups.with_totals(size=F.count("*")).rows(), expected)


@pytest.mark.parametrize("hot", HOT_KEY_CHOICES)
def test_lead_skips_slices_emptied_by_filter(spark, events, hot):
    expected = []
    for history in _sorted_events_per_key(events):
        positions = [n for n, event in enumerate(history, 1) if event[3] is not None]
        expected += [
            (history[0][0], n, lead)
            for n, lead in zip(positions, [*positions[1:], None])
        ]

    filtered_groups = (
        SkewAwareGroups.of(
            make_df(spark, SCHEMA, events), "key", ["time"], HOT_KEY_CHOICES[hot]
        )
        .with_measures(position=RowNumber())
        .where(F.isnotnull("note"))
        .with_measures(following=Lead("position"))
    )
    assert_same_rows(
        filtered_groups.rows().select("key", "position", "following"), expected
    )


@pytest.mark.parametrize("hot", HOT_KEY_CHOICES)
def test_reduce_returns_one_row_per_key(spark, events, hot):
    groups = SkewAwareGroups.of(
        make_df(spark, SCHEMA, events), "key", hot_keys=HOT_KEY_CHOICES[hot]
    )
    counts_df = groups.reduce(lambda df: df.groupBy("key").count())
    assert_same_rows(counts_df, Counter(event[0] for event in events).items())


def test_row_number_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=1).selectExpr(
        "'busy' AS key", "int(id * 0) AS time"
    )
    groups = SkewAwareGroups.of(
        duplicates_df, "key", ["time"], HotKeys("key", {"busy": 8})
    ).with_measures(position=RowNumber())
    assert sorted(values(groups.rows(), "position")) == list(range(1, 8001))
    rows_by_file = spark.read.parquet(*groups.rows().inputFiles()).groupBy(
        "_metadata.file_name"
    )
    assert max(values(rows_by_file.count(), "count")) <= 2000


def test_row_number_is_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test.")
        yield from batches

    df = spark.range(400, numPartitions=2).selectExpr("id % 2 AS key", "id % 3 AS time")
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    groups = SkewAwareGroups.of(flaky_df, "key", ["time"], HotKeys("key", {0: 4}))
    row_numbers = collect_tuples(
        groups.with_measures(position=RowNumber()).rows(), "key", "position"
    )
    assert sorted(row_numbers) == [(key, n) for key in (0, 1) for n in range(1, 201)]


def test_window_measures_require_ordering(spark):
    with pytest.raises(ValueError, match="order"):
        SkewAwareGroups.of(spark.range(1), "id").with_measures(position=RowNumber())


def test_sampling_detects_only_keys_that_cause_shuffle_skew(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 100_000, -1)
        .when(row_id < 140_000, None)
        .when(row_id < 145_000, -2)
    )
    df = spark.range(300_000).select(key.otherwise(row_id).alias("key"))
    with settings(spark, {ROWS_PER_TASK_SETTING: 1000}):
        hot_keys = find_hot_keys(df, "key")
        assert set(hot_keys.tasks) == {-1, None}
        assert not find_hot_keys(spark.range(300_000), "id")
    assert df.where(hot_keys.matches()).count() == 140_000
    assert df.where(~hot_keys.matches()).count() == 160_000
