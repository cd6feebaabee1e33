"""Base classes for streaming jobs: checkpointing, triggers and an idempotent sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimloom.sources.loads import KeyedTable
from claimloom.sources.tables import Table


def consume(df: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Spark commits state only for evaluated batches."""
    df.write.format("noop").mode("overwrite").save()


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoints and tables in one directory."""

    inputs: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, given one stream for each of ``inputs``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries on streams from any source.

        Args:
            every: Processing-time trigger interval, such as "5 minutes". If omitted, the
                queries process all available data and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def run(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Stream the input tables from ``landing_dir`` until all queries finish or one fails."""
        streams = [
            t.read_stream(self.spark, landing_dir, files_per_batch) for t in self.inputs
        ]
        queries = self.start(*streams, every=every)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()


class KeyedAggregateJob(StreamJob):
    """A streaming aggregation by key. Each batch upserts only the keys that changed."""

    key: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", self.key)

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per key."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.aggregate(*streams).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            consume(updates)
        else:
            self._table.replace(batch_id, updates)
