"""Status transition analysis: transition matrix, workflow variants and delay outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between
from claimloom.functions.statuses import SLOW_STEP_DAYS
from claimloom.operators.joins import with_group_values
from claimloom.operators.measures import RowNumber, Lag
from claimloom.operators.ranking import rank_descending
from claimloom.operators.skew import materialize_if_needed
from claimloom.operators.weighted import WEIGHT, Histogram
from claimloom.plans.claims import with_vertical
from claimloom.plans.facts import sequence_claim_steps
from claimloom.workflow.histories import filter_categorized_steps, category_steps

# Tukey's outer fence: this many interquartile ranges above the third quartile.
_IQR_MULTIPLIER = 3


def _count_transitions(moves: DataFrame) -> DataFrame:
    """Count transitions by duration. ``stands_for_claim`` flags one row per claim and transition."""
    keys = ["claim_id", "from_category", "to_category"]
    is_first = F.row_number().over(Window.partitionBy(keys).orderBy("days")) == 1
    return moves.groupBy(*keys, "days").count().withColumn("stands_for_claim", is_first)


def status_transition_matrix(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each category transition per vertical.

    ``share`` is the fraction of all transitions out of the source category in that vertical.
    """
    per_claim = (
        category_steps(filter_categorized_steps(log))
        .with_measures(from_category=Lag("category"), from_ts=Lag("transition_ts"))
        .where(all_not_null("from_category"))
        .with_columns(
            to_category=F.col("category"), days=days_between("from_ts", "transition_ts")
        )
        .reduce(_count_transitions)
    )
    keys = ["insurance_vertical", "from_category", "to_category"]
    duration_counts = (
        with_vertical(per_claim, claims)
        .groupBy(*keys, "days")
        .agg(
            F.sum("count").alias(WEIGHT), F.count_if("stands_for_claim").alias("claims")
        )
    )
    histogram = Histogram(duration_counts, keys, "days")
    matrix = histogram.grouped().agg(
        F.sum(WEIGHT).alias("moves"),
        F.sum("claims").alias("claims"),
        histogram.mean().alias("avg_days"),
        histogram.percentile(50).alias("median_days"),
    )
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("insurance_vertical", "from_category")
    )
    share = (F.col("moves") / total_outgoing).alias("share")
    return matrix.select(*keys, "moves", "claims", share, "avg_days", "median_days")


def _claim_variants(steps: DataFrame) -> DataFrame:
    """Build each claim's route, collecting only its distinct categories rather than every step."""
    per_category = steps.groupBy("claim_id", "category").agg(
        F.min("step").alias("first_step"),
        F.count("*").alias("steps"),
        F.min("transition_ts").alias("first_ts"),
        F.max("transition_ts").alias("last_ts"),
    )
    ordered_categories = F.sort_array(
        F.collect_list(F.struct("first_step", "category"))
    )
    return per_category.groupBy("claim_id").agg(
        F.array_join(ordered_categories["category"], " > ").alias("route"),
        F.sum("steps").alias("steps"),
        days_between(F.min("first_ts"), F.max("last_ts")).alias("days"),
    )


def workflow_variants(log: DataFrame) -> DataFrame:
    """Rank workflow routes by claim count.

    A route lists a claim's distinct categories in order of first appearance.
    """
    routes = materialize_if_needed(
        category_steps(filter_categorized_steps(log))
        .with_measures(step=RowNumber())
        .reduce(_claim_variants)
        .groupBy("route")
        .agg(
            F.count("*").alias("claims"),
            F.avg("steps").alias("avg_steps"),
            F.avg("days").alias("avg_days"),
        )
    )
    ranked = rank_descending(routes, "claims", "route_rank").with_totals(
        all_claims=F.sum("claims")
    )
    share = (F.col("claims") / F.col("all_claims")).alias("share")
    rank = F.col("route_rank").cast("int")
    return ranked.rows().select("route", "claims", share, rank, "avg_steps", "avg_days")


def step_delay_outliers(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Find steps of a week or more above Tukey's outer fence for their vertical and category."""
    is_slow = F.col("days_in_step") >= SLOW_STEP_DAYS
    # Fast steps are only counted. Slow steps keep step_sequence; a claim has at most one per week.
    group_keys = ["claim_id", "category", "days_in_step", "step_sequence"]
    per_claim = (
        sequence_claim_steps(
            log.where(all_not_null("claim_id")), through="status_category"
        )
        .where(all_not_null("days_in_step"))
        .with_columns(
            category=F.lower("status_category"),
            step_sequence=F.when(is_slow, F.col("step_sequence")),
        )
        .reduce(lambda steps: steps.groupBy(group_keys).count())
    )
    steps = materialize_if_needed(with_vertical(per_claim, claims))

    peer_keys = ["insurance_vertical", "category"]
    duration_counts = steps.groupBy(*peer_keys, "days_in_step").agg(
        F.sum("count").alias(WEIGHT)
    )
    histogram = Histogram(duration_counts, peer_keys, "days_in_step")
    quartiles = histogram.grouped().agg(
        F.sum(WEIGHT).alias("peer_steps"),
        histogram.percentile(25).alias("q1_days"),
        histogram.percentile(75).alias("q3_days"),
    )
    fence = F.col("q3_days") + _IQR_MULTIPLIER * (F.col("q3_days") - F.col("q1_days"))
    slow_steps = steps.where(is_slow).select(
        "claim_id", "step_sequence", *peer_keys, "days_in_step"
    )
    return with_group_values(slow_steps, quartiles, peer_keys).where(
        F.col("days_in_step") > fence
    )
