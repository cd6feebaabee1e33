"""Ingest CSV files from all three feeds as they arrive, loading each line exactly once."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.aggregates import total
from claimloom.sources.deliveries import (
    filter_by_feeds,
    quarantined_lines,
    parse_feed_rows,
)
from claimloom.sources.feeds import ALL_FEEDS
from claimloom.sources.loads import AppendOnlyTable
from claimloom.sources.storage import run_concurrently
from claimloom.sources.tables import EXTRACT_LINES
from claimloom.streaming.job import StreamJob


class ExtractIngest(StreamJob):
    """Append incoming lines to the typed ``tables``, keyed by feed name, or to ``quarantine``."""

    inputs = (EXTRACT_LINES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = {
            feed.name: AppendOnlyTable(spark, f"{folder}/{feed.name}")
            for feed in ALL_FEEDS
        }
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        [lines] = streams
        return {"ingest": filter_by_feeds(lines).writeStream.foreachBatch(self._append)}

    def read(self) -> DataFrame:
        """Count files, loaded rows, quarantined lines, unparseable values and claims per feed."""
        quarantined = self.quarantine.read().select("feed", "file_name")
        loaded = [
            self.tables[feed.name]
            .read()
            .withColumns({"feed": F.lit(feed.name), "claim": F.col(feed.columns[0])})
            .select("feed", "file_name", "claim", "unreadable_values")
            for feed in ALL_FEEDS
        ]
        lines = reduce(DataFrame.union, loaded).unionByName(
            quarantined, allowMissingColumns=True
        )
        return lines.groupBy("feed").agg(
            F.count_distinct("file_name").alias("files"),
            F.count("unreadable_values").alias("loaded_rows"),
            F.count_if(F.isnull("unreadable_values")).alias("quarantined_lines"),
            total("unreadable_values").alias("unreadable_values"),
            F.count_distinct("claim").alias("distinct_claims"),
        )

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        writes = {
            "quarantine": partial(
                self.quarantine.append, batch_id, quarantined_lines(lines)
            )
        }
        for feed in ALL_FEEDS:
            parsed = parse_feed_rows(
                lines, feed, keep=("line_id", "file_name", "line_no")
            )
            writes[feed.name] = partial(self.tables[feed.name].append, batch_id, parsed)
        run_concurrently(self.spark, writes)
