"""Test column expressions. Any malformed CSV text is synthetic test data."""

import csv
import io
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimloom.functions import aggregates, dates, money, statuses
from claimloom.functions.columns import alias_columns
from tests.support import parse_utc, make_df, collect_dicts, collect_tuples, values


def _apply(spark, column_fn, inputs, sql_type="string"):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in inputs])
    return dict(zip(inputs, values(df, column_fn(F.col("value")))))


def test_date_functions_use_utc_regardless_of_session_time_zone(either_spark):
    intervals = [
        (parse_utc("2024-03-01 23:59"), parse_utc("2024-03-02 00:01")),
        (parse_utc("2024-03-01 00:00"), parse_utc("2024-03-01 18:00")),
        (parse_utc("1969-12-31 23:59:59.500"), parse_utc("1970-01-01")),
        (None, parse_utc("2024-03-01")),
    ]
    df = make_df(either_spark, "a timestamp, b timestamp", intervals)
    assert values(df, dates.days_between("a", "b")) == [1, 0, 1, None]
    assert values(df, dates.elapsed_days("a", "b"))[:2] == [120 / 86_400, 0.75]
    assert values(df, dates.utc_day("a"))[2] == date(1969, 12, 31)
    assert values(df, dates.midnight(date(2024, 6, 1)))[0] == parse_utc("2024-06-01")


def test_month_numbers_are_consecutive_across_years_and_round_trip(spark):
    df = make_df(spark, "day date", [(date(2023, 12, 31),), (date(2024, 1, 1),)])
    december, january = values(df, dates.month_number("day"))
    assert january == december + 1
    month_starts = values(df, dates.month_start(dates.month_number("day")))
    assert month_starts == [date(2023, 12, 1), date(2024, 1, 1)]


def test_within_period_is_inclusive_and_false_for_nulls(spark):
    start, end = date(2024, 1, 1), date(2024, 12, 31)
    cases = {
        (start, start, end): True,
        (end, start, end): True,
        (date(2025, 1, 1), start, end): False,
        (start, end, start): False,
        (None, start, end): False,
        (start, start, None): False,
    }
    df = make_df(spark, "day date, start date, end date", cases)
    assert values(df, dates.within_period("day", "start", "end")) == list(
        cases.values()
    )


def test_active_as_of_defaults_to_current_date(spark):
    expected = {date(2000, 1, 1): False, date(9999, 1, 1): True, None: False}
    assert _apply(spark, dates.active_as_of, expected, "date") == expected


def test_conditional_aggregates_treat_null_condition_as_false(spark):
    rows = [(None, 1, 3), (False, 5, 1), (False, None, 9)]
    df = make_df(spark, "wanted boolean, x int, weight int", rows)
    summary_df = df.agg(
        aggregates.any_flag("wanted"),
        aggregates.min_when("wanted", "x"),
        aggregates.sum_when("wanted", "x"),
        aggregates.weighted_mean("x", "weight"),
        aggregates.has_multiple_values("x"),
    )
    assert collect_tuples(summary_df) == [(0, None, 0, 2.0, True)]


def test_to_cents_rounds_half_away_from_zero(spark):
    cents = _apply(spark, money.to_cents, [0.125, -0.125, 19.99], "double")
    assert [str(amount) for amount in cents.values()] == ["0.13", "-0.13", "19.99"]


def test_nan_and_infinity_are_not_finite(spark):
    finite = _apply(
        spark, money.is_finite, [0.0, math.nan, math.inf, -math.inf], "double"
    )
    assert list(finite.values()) == [True, False, False, False]


@pytest.mark.parametrize(
    ("category", "label", "expected"),
    [
        ("ACTION REQUIRED", "Missing document", {"marks_action", "marks_document"}),
        ("Action Required - urgent", "Not approved", {"marks_approved"}),
        ("Unsettled", "Premium unpaid", {"marks_settled", "marks_paid"}),
        ("Payment Complete", "", {"marks_paid"}),
        (None, None, set()),
    ],
)
def test_keyword_rules(spark, category, label, expected):
    df = make_df(
        spark, "status_category string, status_label string", [(category, label)]
    )
    [flags] = collect_dicts(df.select(alias_columns(statuses.step_flags())))
    assert flags == {name: name in expected for name in flags}


def test_is_terminal_requires_full_match_without_trimming(spark):
    expected = {"CLOSED": True, "Duplicate Complaint": True, "Duplicate": False}
    expected |= {"Closed ": False, "Payment Complete": False, None: False}
    assert _apply(spark, statuses.is_terminal, expected) == expected
