"""Date arithmetic. Day boundaries are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Default as-of date for the built-in queries.
REPORTING_DATE = date(2025, 1, 1)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def day_number(ts: ColumnOrName) -> Column:
    """Convert a timestamp to days since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_day(ts: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(day_number(ts))


def days_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Count calendar days between two timestamps. For example, 23:59 to 00:01 is one day."""
    return day_number(end_ts) - day_number(start_ts)


def days_until(ts: ColumnOrName, end_date: date) -> Column:
    """Count calendar days from a timestamp to the given date."""
    return F.datediff(F.lit(end_date), utc_day(ts))


def elapsed_micros(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in microseconds."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def elapsed_days(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in fractional 24-hour days."""
    return elapsed_micros(start_ts, end_ts) / (24 * MICROS_PER_HOUR)


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to a month index that is consecutive across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a ``month_number`` index."""
    month_index = as_column(month_index)
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def quarter_number(date_col: ColumnOrName) -> Column:
    """Convert a date to a quarter index that is consecutive across years."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def within_period(
    date_col: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check whether a date is within an inclusive range; false if any argument is null."""
    return F.coalesce(
        as_column(date_col).between(as_column(start), as_column(end)), F.lit(False)
    )


def active_as_of(end: ColumnOrName, as_of: date | None = None) -> Column:
    """Check whether ``end`` is on or after ``as_of`` (default: today); false if ``end`` is null."""
    return F.coalesce(as_column(end) >= F.lit(as_of or today()), F.lit(False))
