"""Summary KPIs for every combination of a dashboard's filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import sum_when
from claimloom.functions.columns import all_not_null
from claimloom.operators.weighted import WEIGHT, weighted
from claimloom.plans.kpis import is_stuck

_DIMENSIONS = ("insurance_vertical", "claim_type_category", "report_month")


def kpi_drilldown_cube(master: DataFrame) -> DataFrame:
    """Compute KPIs by vertical, claim type and report month, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from null values. The cube expands only pre-aggregated rows.
    """
    weight = F.col(WEIGHT)
    days_col = "ops_time_to_latest_status"
    pre_aggregated = (
        weighted(master)
        .withColumn("report_month", F.trunc("reported_date", "month"))
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum(weight).alias("rows"),
            F.sum(weight * F.col(days_col)).alias("days"),
            sum_when(all_not_null(days_col), weight).alias("timed_rows"),
            F.sum(weight * F.col("ops_reached_settled_flag")).alias("settled"),
            F.sum(weight * F.col("fin_has_completed_payout_flag")).alias("paid"),
            F.sum(weight * F.col("fin_total_payout_amount_usd")).alias("paid_usd"),
            sum_when(is_stuck(), weight).alias("stuck"),
        )
    )
    cube = pre_aggregated.cube(*_DIMENSIONS).agg(
        F.sum("rows").alias("total_claims"),
        F.try_divide(F.sum("days"), F.sum("timed_rows")).alias("avg_resolution_days"),
        (F.sum("settled") * 100 / F.sum("rows")).alias("settled_rate_pct"),
        (F.sum("paid") * 100 / F.sum("rows")).alias("payout_rate_pct"),
        F.sum("paid_usd").alias("total_payout_usd"),
        F.sum("stuck").alias("claims_stuck_14days"),
        F.grouping_id().cast("int").alias("rollup_level"),
    )
    return cube.select("rollup_level", *cube.columns[:-1])
