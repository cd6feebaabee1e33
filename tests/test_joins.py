"""Test salted, lookup and as-of joins against nested-loop reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimloom.operators.as_of import as_of_join
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import (
    filter_by_keys,
    lookup_join,
    salted_join,
    with_group_values,
)
from claimloom.operators.measures import RowNumber
from claimloom.operators.skew import ROWS_PER_TASK_SETTING, HotKeys
from claimloom.sources.storage import largest_source_bytes
from tests.support import assert_same_rows, make_df, physical_plan, settings, values

LEFT = (
    [("hot", 0)] * 30
    + [(None, n) for n in range(9)]
    + [("many", 1), ("one", 2), ("none", 3)]
)
RIGHT = [("many", n) for n in range(3)] + [
    ("hot", 7),
    ("hot", 8),
    (None, 9),
    ("one", 5),
]
RIGHT += [(f"unmatched {n}", n) for n in range(100)]
JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


def _nested_loop_join(how, null_safe):
    for key, a in LEFT:
        matches = [
            b
            for right_key, b in RIGHT
            if right_key == key and (null_safe or key is not None)
        ]
        if how in ("inner", "left"):
            yield from ((key, a, b) for b in matches or [None] * (how == "left"))
        elif bool(matches) == (how == "left_semi"):
            yield key, a


def _make_join_inputs(spark):
    left_df = make_df(spark, "key string, a int", LEFT)
    right_df = make_df(spark, "key string, b int", RIGHT)
    return left_df.repartition(5), right_df.repartition(2)


def _max_partition_rows(df):
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        return max(Counter(values(df, F.spark_partition_id())).values())


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_nested_loop_join(spark, how, null_safe):
    hot_left = HotKeys("key", {"hot": 4, None: 3})
    hot_right = (
        HotKeys("key", {"many": 8, "hot": 2}) if how in ("inner", "left") else None
    )
    joined_df = salted_join(
        *_make_join_inputs(spark),
        "key",
        how,
        hot_left=hot_left,
        hot_right=hot_right,
        null_safe=null_safe,
    )
    assert_same_rows(joined_df, _nested_loop_join(how, null_safe))


@pytest.mark.parametrize("hot", [{}, {"hot": 4}])
def test_salted_join_matches_on_composite_key(spark, hot):
    left_df = make_df(
        spark, "key string, part int", [("hot", 1)] * 5 + [("hot", 2), ("cold", 1)]
    )
    right_df = make_df(
        spark, "key string, part int, b int", [("hot", 1, 7), ("cold", 2, 8)]
    )
    joined_df = salted_join(
        left_df, right_df, "key", hot_left=HotKeys("key", hot), more_keys=["part"]
    )
    assert_same_rows(
        joined_df, [("hot", 1, 7)] * 5 + [("hot", 2, None), ("cold", 1, None)]
    )


def test_lookup_prefilter_handles_mismatched_key_types(cramped_spark):
    lookup_df = cramped_spark.range(200).selectExpr("int(id) AS key")
    joined_df = lookup_join(
        cramped_spark.range(100, 400).toDF("key"), lookup_df, "key", "inner"
    )
    assert_same_rows(joined_df, [(n,) for n in range(100, 200)])


def test_with_group_values_handles_skew_when_too_large_to_broadcast(cramped_spark):
    groups_df = make_df(
        cramped_spark, "a int, b string, c int", [(n, None, -n) for n in range(200)]
    )
    df = make_df(
        cramped_spark, "a long, b string", [(3, None)] * 400 + [(4, None), (4, "other")]
    )
    joined_df = with_group_values(df.coalesce(1), groups_df, ["a", "b"])
    assert_same_rows(
        joined_df, [(3, None, -3)] * 400 + [(4, None, -4), (4, "other", None)]
    )
    assert _max_partition_rows(joined_df.where("a = 3")) <= 200


def test_salting_by_row_number_distributes_single_partition_right_side(cramped_spark):
    left_df = cramped_spark.range(3).toDF("key")
    right_df = cramped_spark.range(800, numPartitions=1).selectExpr(
        "id * 0 AS key", "id AS number"
    )
    hot_keys = HotKeys("key", {0: 8})
    joined_df = salted_join(
        left_df, right_df, "key", hot_right=hot_keys, right_number="number"
    )
    assert_same_rows(joined_df, [(0, n) for n in range(800)] + [(1, None), (2, None)])
    assert _max_partition_rows(joined_df) <= 400


@pytest.mark.parametrize("partitions", [1, 8])
def test_salting_distributes_duplicate_rows_across_tasks(cramped_spark, partitions):
    left_df = cramped_spark.range(800, numPartitions=partitions).selectExpr(
        "id * 0 AS key"
    )
    right_df = cramped_spark.range(5).selectExpr("id AS key", "id AS b")
    assert _max_partition_rows(salted_join(left_df, right_df, "key")) <= 400


def test_window_and_join_handle_skew_in_highly_compressed_file(spark, tmp_path):
    spark.range(600_000, numPartitions=1).selectExpr("id * 0 AS key").write.parquet(
        f"{tmp_path}/t"
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/t")
    assert largest_source_bytes(duplicates_df) < 20_000
    numbered_df = (
        SkewAwareGroups.of(duplicates_df, "key", ["key"])
        .with_measures(number=RowNumber())
        .rows()
    )
    assert _max_partition_rows(numbered_df) <= 300_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_join(duplicates_df, spark.range(5).toDF("key"), "key")
        assert _max_partition_rows(joined_df) <= 300_000


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_large_lookup_falls_back_to_sort_merge_join(cramped_spark, how, null_safe):
    joined_df = lookup_join(*_make_join_inputs(cramped_spark), "key", how, null_safe)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, _nested_loop_join(how, null_safe))


@pytest.mark.parametrize(("wanted", "is_shuffled"), [(100, False), (10_000, True)])
def test_filter_by_keys_broadcasts_only_within_size_threshold(
    cramped_spark, wanted, is_shuffled
):
    df = cramped_spark.range(50_000)
    keys_df = cramped_spark.range(0, 3 * wanted, 3)
    with settings(cramped_spark, {ROWS_PER_TASK_SETTING: 1000}):
        filtered_df = filter_by_keys(df, keys_df, "id")
    assert ("SortMergeJoin" in physical_plan(filtered_df)) == is_shuffled
    assert sorted(values(filtered_df, "id")) == list(range(0, 3 * wanted, 3))


def test_with_group_values_is_null_safe(either_spark):
    groups = [("x", None, 1), (None, "x", 2), (None, None, 3), ("", "", 4)]
    df = make_df(either_spark, "a string, b string", groups * 10)
    groups_df = make_df(either_spark, "a string, b string, value int", groups)
    assert_same_rows(with_group_values(df, groups_df, ["a", "b"]), groups * 10)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_row(either_spark, forward):
    rng = random.Random(3)

    def generate_rows(num_rows):
        keys = ["busy"] * 4 + ["a", "b", "c", None]
        times = [*range(25), None]
        return [
            (rng.choice(keys), rng.choice(times), rng.randrange(9))
            for _ in range(num_rows)
        ]

    def find_nearest_value(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, value) for k, t, value in right_rows if k == key and t is not None
        ]
        if forward:
            return min(
                (row for row in candidates if row[0] >= time), default=(None, None)
            )[1]
        return max((row for row in candidates if row[0] <= time), default=(None, None))[
            1
        ]

    left_rows = generate_rows(150)
    right_rows = generate_rows(70)
    joined_df = as_of_join(
        make_df(either_spark, "key string, time int, a int", left_rows),
        make_df(either_spark, "key string, time int, b int", right_rows),
        "key",
        "time",
        forward,
    )
    assert_same_rows(
        joined_df,
        [(key, time, a, find_nearest_value(key, time)) for key, time, a in left_rows],
    )
