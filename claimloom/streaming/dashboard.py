"""Executive KPI summary, refreshed after each micro-batch of status and payout rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.columns import all_not_null
from claimloom.functions.statuses import is_completed
from claimloom.operators.joins import filter_by_keys, lookup_join
from claimloom.operators.weighted import WEIGHT
from claimloom.plans.kpis import summary_of, summary_sums
from claimloom.plans.progress import (
    combine_progress,
    to_progress_rows,
    build_weighted_master,
)
from claimloom.sources.loads import KeyedTable, KeyBuckets, AppendOnlyTable
from claimloom.sources.storage import materialize, run_concurrently, work_scope
from claimloom.sources.tables import RAW_LOG, RAW_PAYOUTS
from claimloom.streaming.job import StreamJob

_PAID = "total_payout_amount_usd"
_KEYS = ("claim_id", "claim_reference")


def _merge_payout_totals(parts: DataFrame) -> DataFrame:
    is_paid = F.lit(1).alias("has_completed_payout_flag")
    return parts.groupBy("claim_reference").agg(F.sum(_PAID).alias(_PAID), is_paid)


class SummaryDashboard(StreamJob):
    """Maintain ``kpi_summary_dashboard`` over a static claims table and all rows streamed so far.

    State is one small row per claim and one per paid reference, and new rows can be merged in any
    order. The job also stores the summary totals per vertical. Each batch updates these totals
    incrementally, subtracting the affected claims' previous values and adding their current ones.
    """

    inputs = (RAW_LOG, RAW_PAYOUTS)

    def __init__(self, spark: SparkSession, folder: str, claims: DataFrame) -> None:
        super().__init__(spark, folder)
        self._claims = claims.select(
            "claim_id", "claim_reference", "insurance_vertical"
        )
        self._progress = KeyedTable(spark, f"{folder}/progress", "claim_id")
        self._paid = KeyedTable(spark, f"{folder}/paid", "claim_reference")
        self._sums = AppendOnlyTable(spark, f"{folder}/sums")
        self._claims_by = {
            key: AppendOnlyTable(spark, f"{folder}/by_{key}", key) for key in _KEYS
        }

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Process both streams in one query so that each summary is a consistent snapshot."""
        log, payouts = streams
        events = log.unionByName(payouts, allowMissingColumns=True)
        return {"summary": events.writeStream.foreachBatch(self._publish)}

    def read(self) -> DataFrame:
        return summary_of(self._sums.read_latest())

    @work_scope()
    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only log rows have a claim ID, and only payout rows have a payout status.
        progress = to_progress_rows(batch_df)
        completed = batch_df.where(is_completed() & all_not_null("claim_reference"))
        paid = completed.select(
            "claim_reference", F.col("payout_amount_usd").alias(_PAID)
        )
        updates = {
            "progress": partial(
                self._progress.merge, batch_id, progress, combine_progress
            ),
            "paid": partial(self._paid.merge, batch_id, paid, _merge_payout_totals),
        }
        updates |= {
            key: partial(self._claims_by[key].append, 0, self._claims) for key in _KEYS
        }
        run_concurrently(self.spark, updates)
        if self._sums.has(batch_id):
            return
        if prior_batch_ids := self._sums.loads():
            affected = self._touched(progress, paid)
            retractions = self._master(affected, prior_batch_ids[-1]).withColumn(
                WEIGHT, -F.col(WEIGHT)
            )
            deltas = summary_sums(retractions.union(self._master(affected, batch_id)))
            totals = (
                self._sums.read_latest()
                .union(deltas)
                .groupBy("insurance_vertical")
                .sum()
            )
            self._sums.append(batch_id, totals.toDF(*deltas.columns))
        else:
            master = build_weighted_master(
                self._claims, self._progress.read(), self._paid.read()
            )
            self._sums.append(batch_id, summary_sums(master))

    def _touched(self, progress: DataFrame, paid: DataFrame) -> DataFrame:
        """Return the claim records that have new log rows, new payouts or both."""
        log_claims, payout_claims = (
            filter_by_keys(self._claims_by[key].read(near=KeyBuckets(df, key)), df, key)
            for key, df in zip(_KEYS, (progress, paid))
        )
        log_ids = progress.select("claim_id").distinct()
        return materialize(
            log_claims.unionByName(
                lookup_join(payout_claims, log_ids, "claim_id", "left_anti")
            )
        )

    def _master(self, claims: DataFrame, batch_id: int) -> DataFrame:
        """Build the weighted master rows for ``claims`` as of the end of the given batch."""
        progress, paid = (
            table.read(claims, after=batch_id) for table in (self._progress, self._paid)
        )
        return build_weighted_master(claims, progress, paid)
