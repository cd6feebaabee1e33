"""Open claim reports: the stuck-claim worklist, daily backlog, monthly aging and roll-forward.

The time series avoid exploding each claim to one row per period. Each status interval emits a
positive delta at its start and a negative delta at its end, and running sums give the backlog.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import (
    days_until,
    midnight,
    month_number,
    month_start,
    utc_day,
)
from claimloom.functions.statuses import (
    PAYING_CATEGORIES,
    STUCK_AFTER_DAYS,
    UNDECIDED_CATEGORIES,
    in_categories,
    is_terminal,
)
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lead, RowNumber, Lag
from claimloom.operators.periods import fill_periods
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import with_vertical
from claimloom.plans.facts import step_order
from claimloom.workflow.histories import (
    filter_categorized_steps,
    category_steps,
    last_logged_day,
    filter_timestamped_steps,
)

# Aging bands in idle days: (label, inclusive lower bound, exclusive upper bound).
_IDLE_BANDS = (("0-6", 0, 7), ("7-14", 7, 15), ("15+", 15, None))


def stuck_claims_worklist(claims: DataFrame, log: DataFrame, as_of: date) -> DataFrame:
    """Rank open claims past the idle threshold at ``as_of``, longest idle first per vertical."""
    latest = (
        filter_timestamped_steps(log)
        .where(F.col("transition_ts") < midnight(as_of))
        .groupBy("claim_id")
        .agg(
            F.max(F.struct(*step_order(through="status_label"))).alias("step"),
            F.min("transition_ts").alias("first_ts"),
        )
        .select(
            "claim_id",
            "step.status_category",
            "step.status_label",
            F.col("step.transition_ts").alias("last_transition_ts"),
            days_until("step.transition_ts", as_of).alias("idle_days"),
            days_until("first_ts", as_of).alias("age_days"),
        )
    )
    stuck = latest.where(~is_terminal() & (F.col("idle_days") > STUCK_AFTER_DAYS))
    queues = SkewAwareGroups.of(
        materialize_if_needed(with_vertical(stuck, claims)),
        "insurance_vertical",
        order=[F.desc("idle_days"), "claim_id"],
    )
    ranked = queues.with_measures(queue_rank=RowNumber()).rows()
    detail_columns = [*stuck.columns[1:], F.col("queue_rank").cast("int")]
    return ranked.select("claim_id", "insurance_vertical", *detail_columns)


def _open_intervals(claims: DataFrame, valid_steps: DataFrame) -> DataFrame:
    """Return non-terminal steps still active at end of day, at most one per claim and day."""
    intervals = (
        category_steps(valid_steps)
        .with_measures(next_ts=Lead("transition_ts"))
        .with_totals(first_ts=F.min("transition_ts"))
        .with_columns(
            first_day=utc_day("first_ts"),
            day=utc_day("transition_ts"),
            next_day=utc_day("next_ts"),
        )
        .where(~is_terminal() & ~F.col("next_day").eqNullSafe(F.col("day")))
    )
    return with_vertical(intervals.rows(), claims)


def _backlog_per_period(
    intervals: DataFrame, keys: Sequence[str], last: Column, **measures: Column
) -> DataFrame:
    """Count ``open_claims`` and sum their measures by ``keys`` and ``period``, through ``last``.

    Each interval covers the periods in ``[start, stop)``. A null ``stop`` means it is open-ended.
    """
    measures = {"open_claims": F.lit(1), **measures}
    boundaries = F.array(
        F.struct(F.col("start").alias("period"), F.lit(1).alias("sign")),
        F.struct(F.col("stop").alias("period"), F.lit(-1).alias("sign")),
    )
    deltas = (
        intervals.select("*", F.inline(boundaries))
        .where(F.isnotnull("period"))
        .groupBy(*keys, "period")
        .agg(
            *(
                F.sum(measure * F.col("sign")).alias(name)
                for name, measure in measures.items()
            )
        )
        .where(F.col("period") <= last)
    )
    running_window = Window.partitionBy(*keys).orderBy("period")
    return (
        fill_periods(deltas, keys, "period", last)
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .where(F.col("open_claims") > 0)
    )


def daily_backlog(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Count open claims at the end of each day the log spans, by vertical and category."""
    valid_steps = filter_categorized_steps(log)
    keys = ["insurance_vertical", "category"]
    day_bounds = {"start": F.unix_date("day"), "stop": F.unix_date("next_day")}
    intervals = _open_intervals(claims, valid_steps).withColumns(day_bounds)
    backlog = _backlog_per_period(
        intervals, keys, last=F.unix_date(last_logged_day(valid_steps))
    )
    backlog_date = F.date_from_unix_date("period").alias("backlog_date")
    return backlog.select(backlog_date, *keys, "open_claims")


def _months_in_band(label: str, lower: int, upper: int | None) -> Column:
    """Return the ``[start, stop)`` range of months for which an interval is in the band at month end."""
    exit_day = (
        F.col("next_day")
        if upper is None
        else F.least("next_day", F.date_add("day", upper))
    )
    return F.struct(
        F.lit(label).alias("idle_band"),
        month_number(F.date_add("day", lower)).alias("start"),
        month_number(exit_day).alias("stop"),
    )


def backlog_aging(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Count open claims at each month end by aging band, with their mean idle time and age."""
    valid_steps = filter_timestamped_steps(log)
    keys = ["insurance_vertical", "idle_band"]
    banded = (
        _open_intervals(claims, valid_steps)
        .select(
            "*", F.inline(F.array(*(_months_in_band(*band) for band in _IDLE_BANDS)))
        )
        .where(F.isnull("stop") | (F.col("start") < F.col("stop")))
    )
    backlog = _backlog_per_period(
        banded,
        keys,
        last=month_number(last_logged_day(valid_steps)),
        step_days=F.unix_date("day"),
        first_days=F.unix_date("first_day"),
    )
    month_end = F.last_day(month_start("period"))
    open_claims = F.col("open_claims")

    def mean_days_since(day_sum: str) -> Column:
        return (F.unix_date(month_end) * open_claims - F.col(day_sum)) / open_claims

    return backlog.select(
        month_end.alias("month_end"),
        *keys,
        "open_claims",
        mean_days_since("step_days").alias("avg_idle_days"),
        mean_days_since("first_days").alias("avg_age_days"),
    )


def _monthly_movements(steps: DataFrame) -> DataFrame:
    was_closed = F.col("was_terminal").eqNullSafe(True)
    is_undecided = in_categories("status_category", *UNDECIDED_CATEGORIES)
    is_paying = in_categories("status_category", *PAYING_CATEGORIES)
    return steps.groupBy(
        "claim_id", month_number(utc_day("transition_ts")).alias("month")
    ).agg(
        F.count_if(F.isnull("was_terminal")).alias("new_claims"),
        F.count_if(was_closed & is_undecided).alias("reopened"),
        F.count_if(was_closed & is_paying).alias("sent_to_payment"),
        F.count_if(was_closed & ~(is_undecided | is_paying | is_terminal())).alias(
            "other_returns"
        ),
        F.count_if(~was_closed & is_terminal()).alias("closed"),
    )


def backlog_roll_forward(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Roll each vertical's backlog forward by month: opening count plus inflows minus closures.

    A claim that leaves a terminal category is ``reopened`` if it awaits a decision again, and
    ``sent_to_payment`` if it is being paid. Any other open category counts as ``other_returns``.
    """
    inflows = ("new_claims", "reopened", "sent_to_payment", "other_returns")
    valid_steps = filter_timestamped_steps(log)
    movements = (*inflows, "closed")
    steps = category_steps(valid_steps).with_measures(was_terminal=Lag(is_terminal()))
    monthly_totals = (
        with_vertical(steps.reduce(_monthly_movements), claims)
        .groupBy("insurance_vertical", "month")
        .agg(*(F.sum(name).alias(name) for name in movements))
    )
    net_change = sum(map(F.col, inflows)) - F.col("closed")
    open_at_end = F.sum(net_change).over(
        Window.partitionBy("insurance_vertical").orderBy("month")
    )
    last_month = month_number(last_logged_day(valid_steps))
    return fill_periods(
        monthly_totals, ["insurance_vertical"], "month", last_month
    ).select(
        "insurance_vertical",
        month_start("month").alias("month_start"),
        (open_at_end - net_change).alias("open_at_start"),
        *movements,
        open_at_end.alias("open_at_end"),
    )
