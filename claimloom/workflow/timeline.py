"""Combined timeline of status changes and payments for each claim reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.statuses import is_completed
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import RowNumber, RunningSum

_EVENT_COLUMNS = ("event_ts", "event_kind", "event_status", "detail", "amount_usd")


def claim_timeline(log: DataFrame, payouts: DataFrame) -> DataFrame:
    """Sequence each claim's status changes and payments, with a running total of the amount paid.

    Status changes sort first on timestamp ties. ``detail`` is the label or the payment reference.
    """
    key = "claim_reference"
    null_amount = F.lit(None).cast("double")
    statuses = log.select(
        key,
        "transition_ts",
        F.lit("status"),
        "status_category",
        "status_label",
        null_amount,
    )
    payments = payouts.select(
        key,
        "transaction_ts",
        F.lit("payment"),
        "payout_status",
        "payment_reference",
        "payout_amount_usd",
    )
    events = (
        statuses.union(payments).toDF(key, *_EVENT_COLUMNS).where(all_not_null(key))
    )

    order_by = [
        "event_ts",
        F.desc("event_kind"),
        "event_status",
        "detail",
        "amount_usd",
    ]
    paid_amount = F.coalesce(
        F.when(is_completed("event_status"), F.col("amount_usd")), F.lit(0.0)
    )
    return (
        SkewAwareGroups.of(events, key, order_by)
        .with_measures(event_no=RowNumber(), paid_so_far_usd=RunningSum(paid_amount))
        .rows()
        .select(key, F.col("event_no").cast("int"), *_EVENT_COLUMNS, "paid_so_far_usd")
    )
