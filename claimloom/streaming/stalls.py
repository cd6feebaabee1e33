"""Alerts for open claims that go too long without a transition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.aggregates import flag
from claimloom.functions.dates import day_number, days_between, midnight, today, utc_day
from claimloom.functions.statuses import STUCK_AFTER_DAYS, is_terminal
from claimloom.plans.facts import step_order
from claimloom.sources.loads import KeyedTable
from claimloom.sources.tables import RAW_LOG
from claimloom.streaming.job import StreamJob
from claimloom.workflow.histories import filter_timestamped_steps


def _build_daily_sessions(log: DataFrame) -> DataFrame:
    """Pre-aggregate to one session per claim and day, bounding downstream rows per claim."""
    return (
        filter_timestamped_steps(log)
        .groupBy("claim_id", day_number("transition_ts").alias("day"))
        .agg(
            F.min("transition_ts").alias("first_ts"),
            F.max(F.struct(*step_order(through="status_category"))).alias("last_step"),
        )
        .drop("day")
    )


def _merge_sessions(bursts: DataFrame) -> DataFrame:
    """Merge a claim's sessions at most ``STUCK_AFTER_DAYS`` apart and compute their alert dates."""
    claim_window = Window.partitionBy("claim_id").orderBy("first_ts")
    preceding_window = claim_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_days = days_between(
        F.max("last_step.transition_ts").over(preceding_window), "first_ts"
    )
    alert_date = F.date_add(utc_day("last_step.transition_ts"), STUCK_AFTER_DAYS + 1)
    return (
        bursts.withColumn("follows_pause", flag(gap_days > STUCK_AFTER_DAYS))
        .withColumn("burst", F.sum("follows_pause").over(claim_window))
        .groupBy("claim_id", "burst")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_step").alias("last_step"))
        .withColumn(
            "alert_date", F.when(~is_terminal("last_step.status_category"), alert_date)
        )
        .withColumn("resumed_ts", F.lead("first_ts").over(claim_window))
    )


class StallAlerts(StreamJob):
    """Track every stall of an open claim and when activity resumed.

    The table stores one row per activity session, not per step: a late row can only shorten a gap,
    so a session's intermediate steps are never needed again. Each session that ends in a
    non-terminal status stores its alert date, so the alert becomes due even if no more rows arrive.
    """

    inputs = (RAW_LOG,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/alerts", "claim_id")

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        [log] = streams
        return {"alerts": log.writeStream.foreachBatch(self._update)}

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return alerts due at the start of ``as_of`` (default: today), ignoring later steps."""
        as_of = as_of or today()
        resumed_ts = F.when(F.col("resumed_ts") < midnight(as_of), F.col("resumed_ts"))
        idle_until = F.coalesce(resumed_ts, midnight(as_of))
        due_alerts = self._table.read().where(F.col("alert_date") <= F.lit(as_of))
        return due_alerts.select(
            "claim_id",
            F.col("last_step.transition_ts").alias("stalled_since_ts"),
            "last_step.status_category",
            "alert_date",
            resumed_ts.alias("resumed_ts"),
            days_between("last_step.transition_ts", idle_until).alias("idle_days"),
        )

    def _update(self, log: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id, _build_daily_sessions(log), _merge_sessions)
