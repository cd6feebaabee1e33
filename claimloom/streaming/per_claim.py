"""Streaming tables with one row per claim: latest status, workflow metrics and payout totals."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import max_when, sum_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import SECONDS_PER_DAY
from claimloom.functions.statuses import is_completed, is_terminal
from claimloom.plans.facts import STEP_ORDER
from claimloom.plans.rollups import flag_steps, workflow_columns
from claimloom.sources.feeds import PAYOUTS
from claimloom.sources.tables import RAW_LOG, RAW_PAYOUTS
from claimloom.streaming.job import KeyedAggregateJob


class LatestStatus(KeyedAggregateJob):
    """Track each claim's latest status by step order, so late-arriving rows cannot revert it."""

    inputs = (RAW_LOG,)
    key = "claim_id"

    def aggregate(self, df: DataFrame) -> DataFrame:
        output_columns = (
            "claim_reference",
            "transition_ts",
            "status_category",
            "status_label",
        )
        return (
            df.where(all_not_null("claim_id", "transition_ts"))
            .groupBy("claim_id")
            .agg(F.max(F.struct(*STEP_ORDER)).alias("step"))
            .select("claim_id", *(f"step.{name}" for name in output_columns))
            .withColumn("is_terminal", is_terminal())
        )


class ClaimMetrics(KeyedAggregateJob):
    """Track each claim's milestones, step count and friction counts, as in ``agg_logs``.

    Gaps between steps sum to the claim's total duration, so the mean gap needs no step history.
    """

    inputs = (RAW_LOG,)
    key = "claim_id"

    def aggregate(self, df: DataFrame) -> DataFrame:
        ts = "transition_ts"
        span_days = (
            F.unix_seconds(F.max(ts)) - F.unix_seconds(F.min(ts))
        ) / SECONDS_PER_DAY
        columns = workflow_columns(
            avg_gap_days=F.try_divide(span_days, F.count(ts) - 1)
        )
        return (
            flag_steps(df)
            .where(all_not_null("claim_id"))
            .groupBy("claim_id")
            .agg(*columns)
        )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a large number of identical rows
    would otherwise all be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class PayoutTotals(KeyedAggregateJob):
    """Track each claim's payout total, deduplicating redelivered rows however late they arrive.

    State is unbounded: one row per distinct transaction is retained indefinitely.
    """

    inputs = (RAW_PAYOUTS,)
    key = "claim_reference"

    def aggregate(self, df: DataFrame) -> DataFrame:
        amount = "payout_amount_usd"
        # State keys are compared as bytes. Adding zero normalizes -0.0 to 0.0.
        payouts = df.where(all_not_null("claim_reference")).withColumn(
            amount, F.col(amount) + 0.0
        )
        return (
            _deduplicate_within_batches(payouts.select(PAYOUTS.columns))
            .dropDuplicates()
            .groupBy("claim_reference")
            .agg(
                F.count("*").alias("transactions"),
                F.count_if(is_completed()).alias("completed_transactions"),
                sum_when(is_completed(), amount).alias("paid_usd"),
                max_when(is_completed(), "transaction_ts").alias("last_payout_ts"),
            )
        )
