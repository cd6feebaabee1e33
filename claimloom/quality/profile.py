"""Column-level data profiling for the three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import max_when, sum_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import utc_day
from claimloom.sources.feeds import ALL_FEEDS, Feed, Feeds, Field

# Each data type has its own value column, so values are compared without type conversion.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "date": "day",
    "timestamp": "instant",
    "double": "number",
}
_PROFILE_KEYS = ("table_name", "column_name", "is_text")


def _cell(feed: Feed, field: Field, value: Column) -> Column:
    value_columns = [
        (value if sql_type == field.sql_type else F.lit(None))
        .cast(sql_type)
        .alias(column_name)
        for sql_type, column_name in _VALUE_COLUMN_BY_TYPE.items()
    ]
    keys = (feed.table, field.header.lower(), field.sql_type == "string")
    return F.struct(
        *(F.lit(key).alias(name) for key, name in zip(keys, _PROFILE_KEYS)),
        *value_columns,
    )


def _unpivot_feed(feed: Feed, rows: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count row per column so empty tables appear."""
    values = F.array(*(_cell(feed, field, F.col(field.name)) for field in feed.fields))
    placeholders = F.array(*(_cell(feed, field, F.lit(None)) for field in feed.fields))
    return rows.select(F.inline(values), F.lit(1).alias("rows")).union(
        rows.sparkSession.range(1, numPartitions=1).select(
            F.inline(placeholders), F.lit(0)
        )
    )


def raw_column_profile(feeds: Feeds) -> DataFrame:
    """Compute each column's null, distinct, top-value and blank counts, max length and date range.

    Distinct counts are exact. Each table is scanned once, and a single aggregation computes the
    value frequencies of all columns.
    """
    unpivoted = reduce(DataFrame.union, map(_unpivot_feed, ALL_FEEDS, feeds))
    value_counts = unpivoted.groupBy(
        *_PROFILE_KEYS, *_VALUE_COLUMN_BY_TYPE.values()
    ).agg(F.sum("rows").alias("rows"))

    has_value = (
        all_not_null("text")
        | all_not_null("day")
        | all_not_null("instant")
        | all_not_null("number")
    )
    day = F.coalesce("day", utc_day("instant"))
    return (
        value_counts.groupBy(*_PROFILE_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_when(~has_value, "rows").alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.coalesce(max_when(has_value, "rows"), F.lit(0)).alias("top_count"),
            F.when(F.col("is_text"), sum_when(F.trim("text") == "", "rows")).alias(
                "blank_count"
            ),
            F.max(F.length("text")).alias("max_length"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .drop("is_text")
    )
