"""Build a batch's derived relations in layers, each reading from materialized relations.

This way the log is sorted once and the master is joined once, regardless of how many relations
depend on them. Relations within a layer are built concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.groups import SkewAwareGroups
from claimloom.plans import facts, kpis, rollups, step_kpis
from claimloom.plans.master import claim_master_from_layers
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import run_concurrently

RelationBuilder = Callable[[], DataFrame]
# Takes a relation's name and builder, and returns the DataFrame that downstream layers read.
Materializer = Callable[[str, RelationBuilder], DataFrame]


def _build_layer(
    spark: SparkSession, keep: Materializer, **builders: RelationBuilder
) -> dict[str, DataFrame]:
    actions = {name: partial(keep, name, builder) for name, builder in builders.items()}
    return run_concurrently(spark, actions)


def build_model(
    feeds: Feeds, as_of: date | None, keep: Materializer
) -> dict[str, DataFrame]:
    """Build the three fact tables, the two rollups and the claim master, keyed by name."""
    build_layer = partial(_build_layer, feeds.claims.sparkSession, keep)
    fact_layer = build_layer(
        fact_claim=partial(facts.fact_claim, feeds.claims, as_of),
        fact_claim_status=partial(facts.fact_claim_status, feeds.log),
        fact_claim_payout=partial(facts.fact_claim_payout, feeds.payouts),
    )
    claims, statuses, payouts = fact_layer.values()
    rollup_layer = build_layer(
        agg_logs=partial(rollups.agg_logs_from_facts, statuses),
        agg_payout=partial(rollups.agg_payout, payouts),
    )
    master_layer = build_layer(
        int_claim_master=partial(
            claim_master_from_layers, claims, statuses, *rollup_layer.values()
        )
    )
    return fact_layer | rollup_layer | master_layer


def build_reports(
    model: Mapping[str, DataFrame], keep: Materializer
) -> dict[str, DataFrame]:
    """Build the five KPI reports from the output of ``build_model``, keyed by name."""
    claims = model["fact_claim"]
    master = model["int_claim_master"]
    steps = SkewAwareGroups.of(model["fact_claim_status"], "claim_id")
    return _build_layer(
        master.sparkSession,
        keep,
        kpi_step_timing=partial(
            step_kpis.kpi_step_timing, claims, steps, model["agg_payout"]
        ),
        kpi_workflow_efficiency=partial(kpis.kpi_workflow_efficiency, master),
        kpi_bottleneck_analysis=partial(
            step_kpis.kpi_bottleneck_analysis, claims, steps
        ),
        kpi_friction_correlation=partial(kpis.kpi_friction_correlation, master),
        kpi_summary_dashboard=partial(kpis.kpi_summary_dashboard, master),
    )


def build_relations(
    feeds: Feeds, as_of: date | None, keep: Materializer
) -> dict[str, DataFrame]:
    """Build all eleven derived relations, keyed by name."""
    model = build_model(feeds, as_of, keep)
    return model | build_reports(model, keep)
