"""Incrementally maintained fact table of sequenced status log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.facts import fact_claim_status
from claimloom.sources.feeds import LOG
from claimloom.sources.loads import KeyedTable


class StatusFactsTable:
    """A persisted ``fact_claim_status`` that matches a full rebuild after every load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, "claim_id")

    def add(self, load_id: int, log: DataFrame) -> None:
        """Merge log rows. Rows can arrive out of order, so affected claims are fully resequenced."""
        self._table.merge(load_id, log.select(LOG.columns), fact_claim_status)

    def read(self) -> DataFrame:
        """Return the facts with ``last_load``, the latest load that added a row for the claim."""
        return self._table.read(with_load=True)
