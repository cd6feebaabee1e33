"""Estimate outcomes of open claims by modeling each vertical's workflow as a Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.aggregates import flag, max_when
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between
from claimloom.functions.statuses import is_terminal
from claimloom.operators.chains import compute_expected_rewards
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import null_safe_join
from claimloom.operators.measures import Lead, RunningSum
from claimloom.plans.claims import with_vertical
from claimloom.sources.storage import materialize
from claimloom.workflow.histories import filter_categorized_steps, category_steps

_VERTICAL = "insurance_vertical"


def _steps_with_targets(log: DataFrame) -> SkewAwareGroups:
    """Add the next step as ``target`` and a running count of terminal steps as ``decisions``."""
    return category_steps(filter_categorized_steps(log)).with_measures(
        decisions=RunningSum(flag(is_terminal())),
        target=Lead("category"),
        target_ts=Lead("transition_ts"),
    )


def _transitions_before_decision(
    claims: DataFrame, steps: SkewAwareGroups
) -> DataFrame:
    """Count transitions up to each claim's first terminal step by vertical, state and target."""

    def aggregate_transitions(df: DataFrame) -> DataFrame:
        return df.groupBy("claim_id", F.col("category").alias("state"), "target").agg(
            F.count("*").alias("moves"),
            F.sum(days_between("transition_ts", "target_ts")).alias("days"),
        )

    per_claim = steps.where((F.col("decisions") == 0) & all_not_null("target")).reduce(
        aggregate_transitions
    )
    return (
        with_vertical(per_claim, claims)
        .groupBy(_VERTICAL, "state", "target")
        .agg(F.sum("moves").alias("moves"), F.sum("days").alias("days"))
        .withColumn(
            "moves_out", F.sum("moves").over(Window.partitionBy(_VERTICAL, "state"))
        )
    )


def _link_struct(target: Column, is_reward: Column, measure: str) -> Column:
    weight = F.col(measure) / F.col("moves_out")
    return F.struct(
        target.alias("target"), is_reward.alias("is_reward"), weight.alias("weight")
    )


def _solve_markov_chains(transitions: DataFrame, *links: Column) -> DataFrame:
    link_weights = (
        transitions.select(_VERTICAL, "state", F.inline(F.array(*links)))
        .groupBy(_VERTICAL, "state", "target", "is_reward")
        .agg(F.sum("weight").alias("weight"))
    )
    return compute_expected_rewards(link_weights, _VERTICAL)


def outcome_probabilities(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the absorption probability of each terminal category from each open category."""
    transitions = _transitions_before_decision(claims, _steps_with_targets(log))
    totals = _solve_markov_chains(
        transitions, _link_struct(F.col("target"), is_terminal("target"), "moves")
    )
    return totals.toDF(_VERTICAL, "category", "outcome", "probability")


def expected_remaining_work(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the expected steps and days from each category to a decision, including loops.

    The chain is fitted only on claims that reached a decision, so absorption is guaranteed.
    """
    steps = _steps_with_targets(log).with_totals(is_decided=F.max(is_terminal()))
    transitions = materialize(
        _transitions_before_decision(claims, steps.where(F.col("is_decided")))
    )
    totals = _solve_markov_chains(
        transitions,
        _link_struct(F.col("target"), F.lit(False), "moves"),
        _link_struct(F.lit("steps"), F.lit(True), "moves"),
        _link_struct(F.lit("days"), F.lit(True), "days"),
    )
    keys = [_VERTICAL, "state"]
    expected = totals.groupBy(keys).agg(
        max_when(F.col("quantity") == "steps", "total").alias("expected_steps"),
        max_when(F.col("quantity") == "days", "total").alias("expected_days"),
    )
    observed = transitions.groupBy(keys).agg(F.sum("moves").alias("moves"))
    return null_safe_join(observed, expected, keys).withColumnRenamed(
        "state", "category"
    )
