"""Match streaming settlement events to subsequent payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import MICROS_PER_HOUR, days_between, elapsed_micros
from claimloom.functions.statuses import is_completed, is_settlement
from claimloom.operators.as_of import as_of_join
from claimloom.operators.skew import materialize_if_needed
from claimloom.sources.loads import KeyedTable
from claimloom.sources.tables import RAW_LOG, RAW_PAYOUTS
from claimloom.streaming.job import StreamJob


class SettlementPayments(StreamJob):
    """Match each settlement to the first completed payment in the next ``within_hours``, if any.

    Either side can arrive arbitrarily late, which rules out a watermarked stream-stream join.
    Instead, events are assigned to time buckets of ``within_hours``, and each payment is also
    replicated to the previous bucket. Each claim's bucket then contains every candidate payment
    for its settlements, so a batch recomputes only the affected buckets, even for a claim with a
    long history. Changing ``within_hours`` therefore requires a new job directory.
    """

    inputs = (RAW_LOG, RAW_PAYOUTS)

    def __init__(
        self, spark: SparkSession, folder: str, within_hours: int = 336
    ) -> None:
        super().__init__(spark, folder)
        self._within_hours = within_hours
        self._table = KeyedTable(spark, f"{folder}/settlements", "claim_period")

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        log, payouts = streams
        settlements = log.where(is_settlement()).selectExpr(
            "claim_reference", "transition_ts AS ts", "true AS is_settlement"
        )
        payments = payouts.where(is_completed()).selectExpr(
            "claim_reference",
            "transaction_ts AS ts",
            "false AS is_settlement",
            "payment_reference",
        )
        events = settlements.unionByName(payments, allowMissingColumns=True)
        bucketed = events.where(all_not_null("claim_reference", "ts")).withColumn(
            "claim_period", F.explode(self._periods())
        )
        return {"settlements": bucketed.writeStream.foreachBatch(self._update)}

    def read(self) -> DataFrame:
        settlements = self._table.read().where("is_settlement")
        return settlements.select(
            "claim_reference",
            F.col("ts").alias("settled_ts"),
            F.col("payment.ts").alias("paid_ts"),
            "payment.payment_reference",
            days_between("ts", "payment.ts").alias("lag_days"),
        )

    def _periods(self) -> Column:
        bucket = F.floor(F.unix_seconds("ts") / (max(self._within_hours, 1) * 3600))
        key, prev_key = (
            F.concat_ws(":", n, "claim_reference") for n in (bucket, bucket - 1)
        )
        return F.when(F.col("is_settlement"), F.array(key)).otherwise(
            F.array(key, prev_key)
        )

    def _update(self, events: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id, events, self._match)

    def _match(self, events: DataFrame) -> DataFrame:
        events = materialize_if_needed(events.distinct())
        # Break timestamp ties in favor of payments with a non-null reference.
        is_null_ref = F.isnull("payment_reference").alias("is_unnamed")
        payments = events.where(~F.col("is_settlement")).select(
            "claim_period",
            "ts",
            F.struct("ts", is_null_ref, "payment_reference").alias("payment"),
        )
        is_on_time = (
            elapsed_micros("ts", "payment.ts") <= self._within_hours * MICROS_PER_HOUR
        )
        return as_of_join(
            events, payments, "claim_period", "ts", forward=True
        ).withColumn(
            "payment", F.when(F.col("is_settlement") & is_on_time, F.col("payment"))
        )
