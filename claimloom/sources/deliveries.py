"""Line-by-line validation and parsing of delivered CSV files.

Each line is a row of ``line_id``, ``feed``, ``file_name``, ``line_no`` and ``line_text``. Lines
are parsed independently, so an unclosed quote cannot corrupt the rest of the file, and a file of
any size can be split across tasks. The trade-off is that multiline records are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.aggregates import flag
from claimloom.functions.columns import alias_columns
from claimloom.functions.csv_text import (
    field_text,
    is_well_quoted,
    parse_value,
    split_fields,
)
from claimloom.operators.measures import RowNumber
from claimloom.sources.feeds import ALL_FEEDS, Feed
from claimloom.sources.storage import exists, materialize
from claimloom.sources.text_files import in_file_order, read_lines

SKIPPED = "skipped"
QUARANTINED = "quarantined"
ACCEPTED = "accepted"


def read_delivered_lines(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read files in ``<delivery_dir>/<feed name>/`` as numbered lines, skipping missing feeds."""
    feed_dirs = {feed.name: f"{delivery_dir}/{feed.name}" for feed in ALL_FEEDS}
    feed_dfs = [
        read_lines(spark, feed_dir).withColumn("feed", F.lit(name))
        for name, feed_dir in feed_dirs.items()
        if exists(spark, feed_dir)
    ]
    if not feed_dfs:
        raise FileNotFoundError(
            f"{delivery_dir} holds none of the folders {list(feed_dirs)}."
        )
    return materialize(
        in_file_order(reduce(DataFrame.union, feed_dfs))
        .with_measures(line_no=RowNumber())
        .rows()
        .select(
            "line_id", "feed", "file_name", F.col("line_no").cast("int"), "line_text"
        )
    )


def filter_by_feeds(lines: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return the lines that belong to the given feeds."""
    return lines.where(F.col("feed").isin([feed.name for feed in feeds]))


def case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Build a conditional expression that selects the ``build_expr`` result for a line's feed."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in ALL_FEEDS)
    )


def verdict() -> Column:
    """Classify a line as skipped (header or blank), quarantined (malformed quotes) or accepted."""
    line = F.col("line_text")
    is_skipped = (F.col("line_no") == 1) | (F.trim(line) == "")
    return (
        F.when(is_skipped, SKIPPED)
        .when(is_well_quoted(line), ACCEPTED)
        .otherwise(QUARANTINED)
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines, each split into a ``fields`` array column."""
    return lines.where(verdict() == ACCEPTED).withColumn(
        "fields", split_fields(F.col("line_text"))
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the quarantined lines with their file name, line number and text."""
    return lines.where(verdict() == QUARANTINED)


def unreadable_values(feed: Feed) -> Column:
    """Count the values in ``fields`` that cannot be parsed as their declared type."""
    count = F.lit(0)
    for position, field in enumerate(feed.fields):
        if field.sql_type != "string":
            text = field_text(F.col("fields"), position)
            count += flag(text.isNotNull() & parse_value(text, field.sql_type).isNull())
    return count


def parse_feed_rows(
    lines: DataFrame, feed: Feed, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse a feed's accepted lines into its declared columns, preceded by the ``keep`` columns.

    Missing, empty and unparseable fields become null, and extra fields are dropped.
    ``field_count`` and ``unreadable_values`` record the number of fields and parse failures.
    """
    parsed_columns = {
        field.name: parse_value(field_text(F.col("fields"), position), field.sql_type)
        for position, field in enumerate(feed.fields)
    }
    return accepted_lines(filter_by_feeds(lines, [feed])).select(
        *keep,
        *alias_columns(parsed_columns),
        F.size("fields").alias("field_count"),
        unreadable_values(feed).alias("unreadable_values"),
    )
