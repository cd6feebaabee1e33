"""Groups of claims linked by shared references or shared payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.aggregates import has_multiple_values
from claimloom.functions.columns import all_not_null
from claimloom.operators.components import connected_components
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.joins import salted_join
from claimloom.operators.skew import materialize_if_needed
from claimloom.sources.feeds import Feeds

_REFERENCE = "claim_reference"


def _reference_edges(pairs: DataFrame, key: str) -> DataFrame:
    """Link each key's references to its minimum reference, as a star graph instead of all pairs."""
    min_references = (
        pairs.groupBy(key)
        .agg(
            F.min(_REFERENCE).alias("a"),
            has_multiple_values(_REFERENCE).alias("has_several"),
        )
        .where("has_several")
    )
    joined = salted_join(
        pairs.where(all_not_null(key, _REFERENCE)), min_references, key, "inner"
    )
    return joined.select("a", F.col(_REFERENCE).alias("b"))


def linked_claim_groups(feeds: Feeds) -> DataFrame:
    """Assign each claim id to its connected component of shared references and payments.

    ``group_id`` is the group's minimum claim id. Only claims and payments with multiple
    references enter the graph, and these are a small fraction of the data.
    """
    claims, log, payouts = feeds
    raw_pairs = claims.select("claim_id", _REFERENCE).union(
        log.select("claim_id", _REFERENCE)
    )
    claim_pairs = materialize_if_needed(
        raw_pairs.where(all_not_null("claim_id")).distinct()
    )
    edges = _reference_edges(claim_pairs, "claim_id").union(
        _reference_edges(
            payouts.select("payment_reference", _REFERENCE), "payment_reference"
        )
    )
    components = (
        SkewAwareGroups.of(
            materialize_if_needed(connected_components(edges)), "component"
        )
        .with_totals(references=F.count("*"))
        .rows()
        .withColumnRenamed("node", _REFERENCE)
    )

    min_references = materialize_if_needed(
        claim_pairs.groupBy("claim_id").agg(F.min(_REFERENCE).alias(_REFERENCE))
    )
    # Claims with no reference are keyed by id; the prefixes prevent collisions with references.
    reference_key = F.concat(F.lit("reference:"), F.coalesce("component", _REFERENCE))
    members = salted_join(min_references, components, _REFERENCE).select(
        "claim_id",
        F.coalesce(reference_key, F.concat(F.lit("claim:"), "claim_id")).alias("group"),
        F.coalesce("references", all_not_null(_REFERENCE).cast("bigint")).alias(
            "group_references"
        ),
    )
    return (
        SkewAwareGroups.of(materialize_if_needed(members), "group")
        .with_totals(group_id=F.min("claim_id"), group_claims=F.count("*"))
        .rows()
        .select("claim_id", "group_id", "group_claims", "group_references")
    )
