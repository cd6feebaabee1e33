"""Test weighted statistics, rankings and time series against pure Python reference results."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from claimloom.operators.periods import fill_periods
from claimloom.operators.ranking import rank_descending, top_per_group
from tests.support import assert_same_rows, make_df


def test_top_per_group_returns_top_n_rows_per_key(spark):
    scores_df = spark.range(5000).selectExpr("nullif(id % 3, 0) AS key", "id AS score")
    expected = [(n % 3 or None, n, (4999 - n) // 3 + 1) for n in range(4994, 5000)]
    assert_same_rows(
        top_per_group(scores_df, "key", [F.desc("score")], 2, "rank"), expected
    )


def test_ties_share_a_rank_and_leave_a_gap(either_spark):
    scores = random.Random(4).choices(range(12), k=200)
    scores_df = make_df(
        either_spark, "score int", [(score,) for score in scores]
    ).repartition(4)
    ranked_df = (
        rank_descending(scores_df, "score", "rank").rows().select("score", "rank")
    )
    assert_same_rows(
        ranked_df, [(s, 1 + sum(other > s for other in scores)) for s in scores]
    )


def test_fill_periods_zero_fills_gaps_through_end_period(spark):
    totals_df = make_df(
        spark, "key string, day int, paid int", [("a", 1, 5), ("a", 3, 7), (None, 4, 9)]
    )
    expected_default_start = [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 7),
        ("a", 4, 0),
        (None, 4, 9),
    ]
    assert_same_rows(
        fill_periods(totals_df, ["key"], "day", F.lit(4)), expected_default_start
    )

    expected_explicit_start = expected_default_start + [
        (None, day, 0) for day in (1, 2, 3)
    ]
    assert_same_rows(
        fill_periods(totals_df, ["key"], "day", F.lit(4), F.lit(1)),
        expected_explicit_start,
    )
