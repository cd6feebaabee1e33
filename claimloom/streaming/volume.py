"""Transition volume per status category over seven-day sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.dates import (
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    day_number,
    elapsed_micros,
)
from claimloom.functions.statuses import step_flags
from claimloom.sources.loads import AppendOnlyTable
from claimloom.sources.tables import RAW_LOG
from claimloom.streaming.job import StreamJob, consume


class TransitionVolume(StreamJob):
    """Count transitions and document requests per category in windows starting at each midnight.

    A row is late if its ``received_at`` is more than ``late_after_hours`` after its event time.
    Unlike a watermark, this check is independent of arrival order. State holds only daily counts
    per category, and each of these is then rolled up into its seven overlapping windows.
    """

    inputs = (RAW_LOG,)

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 336
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_hours = late_after_hours
        self._periods = AppendOnlyTable(spark, f"{folder}/periods")
        self._side_table = f"{folder}/set_aside"

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        [log] = streams
        delay = elapsed_micros("transition_ts", "received_at")
        is_on_time = F.coalesce(
            delay <= self._late_after_hours * MICROS_PER_HOUR, F.lit(False)
        )
        day = F.timestamp_seconds(
            day_number("transition_ts").cast("bigint") * SECONDS_PER_DAY
        )
        daily_counts = (
            log.where(is_on_time)
            .groupBy(day.alias("day"), F.lower("status_category").alias("category"))
            .agg(
                F.count("*").alias("transitions"),
                F.count_if(step_flags()["marks_document"]).alias("doc_requests"),
            )
        )
        side_output_writer = log.where(~is_on_time).writeStream.format("parquet")
        return {
            "periods": daily_counts.writeStream.outputMode("complete").foreachBatch(
                self._publish
            ),
            "set_aside": side_output_writer.option("path", self._side_table),
        }

    def read(self) -> DataFrame:
        return self._periods.read_latest()

    def read_set_aside(self) -> DataFrame:
        """Return the log rows excluded for a missing timestamp or late arrival."""
        return self.spark.read.parquet(self._side_table)

    def _publish(self, daily_counts: DataFrame, batch_id: int) -> None:
        if self._periods.has(batch_id):
            consume(daily_counts)
            return
        window_counts = daily_counts.groupBy(
            F.window("day", "7 days", "1 day"), "category"
        ).agg(
            F.sum("transitions").alias("transitions"),
            F.sum("doc_requests").alias("doc_requests"),
        )
        window_start = F.col("window.start").alias("period_start")
        self._periods.append(
            batch_id, window_counts.select(window_start, "*").drop("window")
        )
