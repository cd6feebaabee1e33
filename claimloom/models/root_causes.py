"""Subgroup discovery: find the attributes and early steps associated with stuck claims."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import flag, max_when
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import midnight
from claimloom.functions.statuses import is_terminal, step_flags
from claimloom.models.features import intake_features, to_category
from claimloom.models.stall_risk import is_stalled
from claimloom.operators.measures import Lead, RowNumber
from claimloom.plans.claims import merge_claim_records
from claimloom.plans.facts import group_claim_steps
from claimloom.sources.storage import materialize
from claimloom.workflow.histories import filter_timestamped_steps

_ATTRIBUTES = ("vertical", "claim_type", "loss_timing", "days_to_report")
_ROUTING_ATTRIBUTES = ("channel", "team", "assessor")
_EARLY_STEPS = 3
# Features derived from a claim's history, mapped to the step at which each becomes known.
_KNOWN_AT_STEP = {
    "first_step_type": 1,
    "second_step_type": 2,
    "second_step": 2,
    "third_step": 3,
    "early_document_request": _EARLY_STEPS,
}
_MAX_CONDITIONS = 3
_CONDITION_COLUMNS = tuple(f"condition_{i}" for i in range(_MAX_CONDITIONS))


def _summarize_early_history(log: DataFrame, as_of: date) -> DataFrame:
    """Return each claim's early-step features and the last step where it stalled in an open status.

    Features of steps not yet reached are null, because encoding their absence would leak the stall.
    """
    step = F.col("step")
    has_document_request = max_when(
        step <= _EARLY_STEPS, step_flags()["marks_document"]
    )

    def summarize(steps: DataFrame) -> DataFrame:
        return steps.groupBy("claim_id").agg(
            F.count("*").alias("steps"),
            max_when(~is_terminal() & is_stalled(as_of), step).alias("last_stall"),
            max_when(step == 1, to_category("TransitionType")).alias("first_step_type"),
            max_when(step == 2, to_category("TransitionType")).alias(
                "second_step_type"
            ),
            max_when(step == 2, to_category("status_category")).alias("second_step"),
            max_when(step == 3, to_category("status_category")).alias("third_step"),
            F.when(has_document_request, "yes").alias("early_document_request"),
        )

    return (
        group_claim_steps(
            filter_timestamped_steps(log).where(
                F.col("transition_ts") < midnight(as_of)
            ),
            "status_label",
        )
        .with_measures(step=RowNumber(), next_ts=Lead("transition_ts"))
        .reduce(summarize)
    )


def _aggregate_subgroups(
    claims: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Count total and stuck claims per condition set, exploding distinct profiles, not claims.

    Each claim is evaluated at every early step it reached, using only the conditions known at that
    step and the stalls from that step on. This prevents an effect from being reported as a cause.
    """
    from_step, features = F.col("from_step"), dict(attributes)
    features |= {
        name: F.when(from_step >= step, F.col(name))
        for name, step in _KNOWN_AT_STEP.items()
    }
    conditions = [
        F.struct(
            F.concat(F.lit(f"{name} = "), value).alias("text"),
            F.lit(_KNOWN_AT_STEP.get(name, 1)).alias("known_at"),
        )
        for name, value in features.items()
    ]
    profile = F.filter(
        F.array(*conditions), lambda condition: condition["text"].isNotNull()
    )
    reached_steps = F.sequence(
        F.lit(1), F.least("steps", F.lit(_EARLY_STEPS)).cast("int")
    )
    count_exprs = {
        "claims": F.count("*"),
        "stuck_claims": F.sum(flag(F.col("last_stall") >= from_step)),
    }
    profiles = (
        claims.withColumn("from_step", F.explode(reached_steps))
        .groupBy("from_step", profile.alias("profile"))
        .agg(*alias_columns(count_exprs))
        # Each profile explodes into hundreds of rows, so stop AQE from coalescing small partitions.
        .repartition(
            int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions")), "profile"
        )
    )
    return materialize(
        _explode_condition_combinations(profiles)
        .groupBy(*_CONDITION_COLUMNS, "from_step", "known_at")
        .agg(*alias_columns({name: F.sum(name) for name in count_exprs}))
        .withColumn("conditions", F.array_compact(F.array(*_CONDITION_COLUMNS)))
        .select("conditions", "from_step", "known_at", *count_exprs)
        .withColumn("stuck_rate", F.col("stuck_claims") / F.col("claims"))
    )


def _explode_condition_combinations(profiles: DataFrame) -> DataFrame:
    """Return one row per combination of conditions, with the step at which all of them are known.

    Each of ``_CONDITION_COLUMNS`` holds a condition from later in the profile than the previous
    column. Once a column is null, so are the remaining ones.
    """
    combinations = profiles.withColumn("known_at", F.lit(1))
    for column in _CONDITION_COLUMNS:
        exploded = F.posexplode(F.array_append("profile", F.lit(None))).alias(
            "place", "chosen"
        )
        combinations = combinations.select("*", exploded).withColumns(
            {
                column: F.col("chosen.text"),
                "known_at": F.greatest("known_at", "chosen.known_at"),
                "profile": F.slice("profile", F.col("place") + 2, F.size("profile")),
            }
        )
        combinations = combinations.drop("place", "chosen")
    return combinations


def _z_score(expected_rate: Column) -> Column:
    standard_error = F.sqrt(expected_rate * (1 - expected_rate) / F.col("claims"))
    return F.try_divide(F.col("stuck_rate") - expected_rate, standard_error)


def bottleneck_root_causes(
    claims: DataFrame,
    log: DataFrame,
    as_of: date,
    min_claims: int = 20,
    min_z_score: float = 3.0,
    routing: DataFrame | None = None,
) -> DataFrame:
    """Find combinations of up to three conditions with an unusually high rate of stuck claims.

    A subgroup is returned only if its rate is significantly higher than that of each parent
    subgroup, so one cause is not repeated with redundant conditions. Rows are sorted by descending
    ``excess_stuck_claims``, the stuck claims beyond those expected at the overall rate. Results are
    associations to investigate, not proven causes. ``from_step`` is the step at which all
    conditions are known. Rates count stalls from that step on, among the claims that reached it.

    Args:
        routing: Optional channel, team and assessor assignments to use as additional conditions.
    """
    enriched = _summarize_early_history(log, as_of).join(
        merge_claim_records(claims), "claim_id", "left"
    )
    attributes = {name: intake_features()[name] for name in _ATTRIBUTES}
    if routing is not None:
        first_routing = routing.groupBy("claim_id").agg(
            F.min(F.struct("routing_id", *_ROUTING_ATTRIBUTES))
        )
        enriched = enriched.join(
            first_routing.toDF("claim_id", "routed"), "claim_id", "left"
        )
        attributes |= {
            name: to_category(f"routed.{name}") for name in _ROUTING_ATTRIBUTES
        }
    # Safe to prune early: if a subgroup meets the minimum support, so do its parents.
    subgroups = _aggregate_subgroups(enriched, attributes).where(
        F.col("claims") >= min_claims
    )
    overall_rates = subgroups.where(F.size("conditions") == 0).select(
        "from_step", "stuck_rate"
    )
    parent_rates = subgroups.selectExpr(
        "from_step", "conditions AS parent", "stuck_rate AS parent_rate"
    )
    excess = F.col("stuck_claims") - F.col("claims") * F.col("overall_rate")
    return (
        subgroups.where(F.col("known_at") == F.col("from_step"))
        .withColumn("dropped", F.explode("conditions"))
        .withColumn("parent", F.array_remove("conditions", F.col("dropped")))
        .join(parent_rates, ["from_step", "parent"])
        .groupBy(subgroups.columns)
        .agg(F.max("parent_rate").alias("best_simpler_rate"))
        .join(overall_rates.toDF("from_step", "overall_rate"), "from_step")
        .withColumn("z_score", _z_score(F.col("best_simpler_rate")))
        .where((F.col("z_score") >= min_z_score) & (excess > 0))
        .withColumns(
            {
                "conditions": F.array_join("conditions", " and "),
                "lift": F.try_divide("stuck_rate", "overall_rate"),
                "excess_stuck_claims": excess,
            }
        )
        .drop("known_at", "overall_rate")
        .orderBy(F.desc("excess_stuck_claims"), "conditions")
    )
