"""Restatement of closed months caused by late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import sum_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between, utc_day
from claimloom.functions.statuses import is_completed
from claimloom.sources.feeds import LOG, PAYOUTS, Feed

_LATE_FROM_DAYS = 7


def _monthly_arrivals(
    feed: Feed, df: DataFrame, ts: str, *extra_aggs: Column
) -> DataFrame:
    delay_days = days_between(ts, "received_at")
    return (
        df.where(all_not_null(ts))
        .withColumn("in_time", utc_day("received_at") <= F.last_day(utc_day(ts)))
        .groupBy(
            F.lit(feed.name).alias("feed"),
            F.trunc(utc_day(ts), "month").alias("event_month"),
        )
        .agg(
            F.count("*").alias("final_rows"),
            F.count_if("in_time").alias("rows_at_close"),
            F.count_if(delay_days >= _LATE_FROM_DAYS).alias("rows_7plus_days_late"),
            F.max(delay_days).alias("max_delay_days"),
            *extra_aggs,
        )
    )


def late_arrival_restatement(log: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compare row counts and paid amounts at month end with current totals, per feed and month."""
    amount_col = "payout_amount_usd"
    payout_arrivals = _monthly_arrivals(
        PAYOUTS,
        payouts,
        "transaction_ts",
        sum_when(is_completed(), amount_col).alias("final_paid_usd"),
        sum_when(is_completed() & F.col("in_time"), amount_col).alias(
            "paid_at_close_usd"
        ),
    )
    log_arrivals = _monthly_arrivals(LOG, log, "transition_ts")
    return log_arrivals.unionByName(payout_arrivals, allowMissingColumns=True)
