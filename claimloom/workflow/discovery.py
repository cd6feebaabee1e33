"""Process discovery and conformance checking for each vertical's claim workflow.

The model is a directly-follows graph over status categories, pruned to frequent transitions.
Support is counted in claims, not transitions, so a single high-volume claim cannot skew the model.
Open claims are scored on the transitions observed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.aggregates import min_when, sum_when, weighted_mean
from claimloom.functions.columns import normalize_text
from claimloom.operators.joins import with_group_values
from claimloom.plans.claims import with_vertical
from claimloom.plans.facts import group_claim_steps
from claimloom.workflow.histories import filter_categorized_steps
from claimloom.workflow.spells import spell_starts

START = "(start)"
_TRANSITION_KEYS = ["insurance_vertical", "from_category", "to_category"]


def _distinct_transitions(spells: DataFrame) -> DataFrame:
    transitions = spells.groupBy(
        "claim_id",
        F.coalesce("came_from", F.lit(START)).alias("from_category"),
        F.col("category").alias("to_category"),
    ).agg(
        F.count("*").alias("moves"),
        F.min("step").alias("first"),
        F.max("step").alias("last"),
    )
    first_visit = F.min("first").over(Window.partitionBy("claim_id", "to_category"))
    return transitions.withColumn("is_return", F.col("last") > first_visit).drop(
        "first", "last"
    )


def count_claim_transitions(claims: DataFrame, log: DataFrame) -> DataFrame:
    """Count each category transition per claim, ignoring case and leading or trailing spaces.

    ``is_return`` flags transitions back to a category that the claim had already visited.
    """
    valid_steps = filter_categorized_steps(log).where(
        normalize_text("status_category") != ""
    )
    steps = group_claim_steps(valid_steps, through="status_category")
    spells = spell_starts(
        steps.with_columns(category=normalize_text("status_category"))
    )
    return with_vertical(spells.reduce(_distinct_transitions), claims)


def discover_workflow(
    transitions: DataFrame, min_support: float = 0.01, min_share: float = 0.04
) -> DataFrame:
    """Assign each transition from ``count_claim_transitions`` a ``role`` in its vertical's model.

    The role is "loop" if it mostly revisits a category, "choice" for one of several forward
    transitions, "sequence" for the only forward transition, and "noise" if pruned from the model.

    Args:
        min_support: Minimum fraction of the vertical's claims that must make the transition.
        min_share: Minimum share among the outgoing transitions of its source category.
    """
    vertical_window = Window.partitionBy("insurance_vertical")
    source_window = Window.partitionBy("insurance_vertical", "from_category")
    starting_claims = F.when(F.col("from_category") == START, F.col("claims"))
    transition_stats = (
        transitions.groupBy(_TRANSITION_KEYS)
        .agg(
            F.count("*").alias("claims"),
            F.sum("moves").alias("moves"),
            F.count_if("is_return").alias("returning_claims"),
        )
        .withColumn(
            "support", F.col("claims") / F.sum(starting_claims).over(vertical_window)
        )
        .withColumn("share", F.col("claims") / F.sum("claims").over(source_window))
    )
    is_frequent = (F.col("support") >= min_support) & (F.col("share") >= min_share)
    is_loop = F.col("returning_claims") * 2 > F.col("claims")
    role = (
        F.when(~is_frequent, "noise")
        .when(is_loop, "loop")
        .when(F.count_if(is_frequent & ~is_loop).over(source_window) > 1, "choice")
        .otherwise("sequence")
    )
    return transition_stats.select(
        *_TRANSITION_KEYS, role.alias("role"), "claims", "moves", "support", "share"
    )


def score_conformance(transitions: DataFrame, workflow: DataFrame) -> DataFrame:
    """Score each claim's conformance to its vertical's model.

    ``deviation`` is the fraction of the claim's transitions outside the model, ``surprise_bits`` is
    the mean surprisal per transition, and ``rarest_deviation`` is the rarest deviating transition.
    """
    is_deviation = F.coalesce(F.col("role") == "noise", F.lit(True))
    label = F.concat_ws(" > ", "from_category", "to_category").alias("move")
    return (
        with_group_values(
            transitions,
            workflow.select(*_TRANSITION_KEYS, "role", "share"),
            _TRANSITION_KEYS,
        )
        .groupBy("claim_id", "insurance_vertical")
        .agg(
            F.sum("moves").alias("moves"),
            sum_when(is_deviation, "moves").alias("deviating_moves"),
            (sum_when(is_deviation, "moves") / F.sum("moves")).alias("deviation"),
            weighted_mean(F.log2(1 / F.col("share")), "moves").alias("surprise_bits"),
            min_when(is_deviation, F.struct("share", label))["move"].alias(
                "rarest_deviation"
            ),
        )
    )
