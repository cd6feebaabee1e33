"""Audits of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.csv_text import (
    field_text,
    has_clock,
    parse_amount,
    parse_date,
    split_fields,
)
from claimloom.sources.deliveries import (
    ACCEPTED,
    QUARANTINED,
    SKIPPED,
    accepted_lines,
    case_by_feed,
    filter_by_feeds,
    unreadable_values,
    verdict,
)


def extract_file_audit(lines: DataFrame) -> DataFrame:
    """Count each file's lines by validation outcome and check for the expected header."""
    line = F.col("line_text")
    is_accepted = F.col("verdict") == ACCEPTED
    expected_header = case_by_feed(lambda feed: F.lit(",".join(feed.headers).lower()))
    expected_field_count = case_by_feed(lambda feed: F.lit(len(feed.fields)))
    distinct_rows = F.count_distinct(F.when(is_accepted, line))
    return (
        filter_by_feeds(lines)
        .withColumn("verdict", verdict())
        .withColumn("fields", F.when(is_accepted, split_fields(line)))
        .select(
            "feed",
            "file_name",
            "line_text",
            "verdict",
            ((F.col("line_no") == 1) & (F.lower(line) == expected_header)).alias(
                "is_right_header"
            ),
            (F.array_size("fields") != expected_field_count).alias("is_misshapen"),
            (case_by_feed(unreadable_values) > 0).alias("is_unreadable"),
        )
        .groupBy("feed", "file_name")
        .agg(
            F.max("is_right_header").alias("header_ok"),
            F.count("*").alias("total_lines"),
            F.count_if(F.col("verdict") == SKIPPED).alias("skipped_lines"),
            F.count_if(F.col("verdict") == QUARANTINED).alias("quarantined_lines"),
            F.count_if(is_accepted).alias("accepted_rows"),
            F.count_if("is_misshapen").alias("misshapen_rows"),
            F.count_if("is_unreadable").alias("unreadable_rows"),
            (F.count_if(is_accepted) - distinct_rows).alias("repeated_rows"),
        )
    )


def extract_schema_drift(lines: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each field's inferred and declared types, per file.

    Inference scans every value, so a single unparseable one makes the field a string.
    """
    declared_types = case_by_feed(
        lambda feed: F.lit([field.sql_type for field in feed.fields])
    )
    text = F.col("text")
    non_null_count = F.count("text")
    is_temporal = F.count(parse_date(text)) == non_null_count
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.count(parse_amount(text)) == non_null_count, "double")
        .when(is_temporal & (F.count_if(has_clock(text)) == 0), "date")
        .when(is_temporal, "timestamp")
        .otherwise("string")
    )
    return (
        accepted_lines(filter_by_feeds(lines))
        .select("*", F.posexplode(declared_types).alias("position", "declared_type"))
        .withColumn("text", field_text(F.col("fields"), F.col("position")))
        .groupBy(
            "feed",
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            "declared_type",
        )
        .agg(
            non_null_count.alias("filled_values"), inferred_type.alias("inferred_type")
        )
        .select(
            "feed",
            "file_name",
            "field_no",
            "filled_values",
            "inferred_type",
            "declared_type",
        )
        .withColumn(
            "drifted",
            ~F.col("inferred_type").isin(F.lit("empty"), F.col("declared_type")),
        )
    )
