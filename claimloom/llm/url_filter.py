"""Allow or block pages by URL, applying explicit rules first and then host reputation.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen,
2004). Distrust is the same computation from blocked hosts on the reversed graph, since a host
controls its outbound links but not its inbound links. Distrust is split across a host's inbound
links, so a large link farm dilutes it. Exposure, the probability that a host's outbound links lead
to a blocked host, is independent of link farm size. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import materialize_work_table
from claimloom.operators.joins import lookup_join, salted_join
from claimloom.operators.skew import find_hot_keys

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host in a link's href. Relative links are skipped, as they point to the same host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, such as ``example.com/de/``."""
        return self.host + self.path


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to host reputation.

    A host is blocked if its distrust or exposure is at least ``min_distrust`` and exceeds its
    trust. A host becomes a seed if the rules assign the same verdict to over half of its pages.

    The host is parsed from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path follows up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and
    such pages are allowed. Null HTML has no links. Block rules take precedence over allow rules of
    equal length. Duplicate rows and null ids are classified normally, other columns are ignored,
    and empty input produces empty output.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        rules: Rules to apply. Keep the list short, as it is inlined into the query plan.
        seeds: Additional seeds with ``host`` and ``verdict`` columns. May be arbitrarily large.

    Returns:
        A DataFrame with ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
        ``verdict``, and the host's ``trust`` and ``distrust``.
    """
    parsed_df = pages.select(
        "page_id", _extract_host("url").alias("host"), _url_part("url", 2).alias("path")
    )
    labelled_df = parsed_df.withColumn("fit", _longest_matching_rule(rules)).select(
        *parsed_df.columns, "fit.*"
    )
    all_seeds = _majority_verdicts(labelled_df)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(_lower_ascii("host"), "verdict"))
    graph = materialize_work_table(extract_host_links(pages)), materialize_work_table(
        all_seeds
    )
    exposure = host_exposure(*graph, damping, tolerance)
    reputation = host_reputation(*graph, damping, tolerance).join(
        exposure, "host", "full"
    )

    risk_score = F.greatest("distrust", "exposure")
    is_suspect = (risk_score >= min_distrust) & (risk_score > F.col("trust"))
    return (
        lookup_join(labelled_df, reputation, "host")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict", F.coalesce("verdict", F.when(is_suspect, BLOCK).otherwise(ALLOW))
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct cross-host links as ``source`` and ``target`` columns."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            _extract_host("url").alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", _lower_ascii("target"))
        .where((F.col("source") != "") & (F.col("source") != F.col("target")))
        .distinct()
    )


def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Each seed starts with a score of 1. In each iteration, a host scales the score it just received
    by ``damping`` and splits it evenly among its neighbours. The sum over all iterations is
    personalised PageRank, unnormalised so that scores do not shrink as the graph grows. Both scores
    are propagated in the same joins, with high-degree hosts salted across tasks to mitigate skew.

    Args:
        links: Distinct ``source`` and ``target`` host pairs.
        seeds: DataFrame with ``host`` and ``verdict`` columns.
        tolerance: Maximum residual score summed over all hosts. Iteration continues while further
            propagation could add more than this, however small the per-host scores are.
    """
    _validate_convergence_params(damping, tolerance)

    def build_edge(verdict: str, host_col: str, neighbour_col: str) -> Column:
        endpoints = F.col(host_col).alias("host"), F.col(neighbour_col).alias(
            "neighbour"
        )
        return F.struct(F.lit(verdict).alias("verdict"), *endpoints)

    keys = ["verdict", "host"]
    edge_pair = F.array(
        build_edge(ALLOW, "source", "target"), build_edge(BLOCK, "target", "source")
    )
    edges = materialize_work_table(links.select(F.inline(edge_pair)))
    hot_keys = find_hot_keys(edges, "host")
    weights = materialize_work_table(
        edges.groupBy(keys).agg((damping / F.count("*")).alias("share"))
    )
    deltas = [
        materialize_work_table(
            seeds.select(keys).dropna().distinct().withColumn("score", F.lit(1.0))
        )
    ]
    while _residual_bound(deltas[-1], F.sum("score"), damping) > tolerance:
        outgoing = materialize_work_table(
            deltas[-1].join(weights, keys).selectExpr(*keys, "score * share AS score")
        )
        if outgoing.isEmpty():
            break
        contributions = salted_join(
            edges, outgoing, "host", "inner", hot_left=hot_keys, more_keys=["verdict"]
        )
        incoming = contributions.groupBy("verdict", "neighbour").sum("score")
        deltas.append(materialize_work_table(incoming.toDF(*keys, "score")))

    def sum_scores(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0))

    scores = reduce(DataFrame.union, deltas).groupBy("host")
    return scores.agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def host_exposure(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``exposure`` for every ``host`` with a path to a blocked seed.

    Exposure is 1 for a blocked seed. For any other host, it is ``damping`` times the mean exposure
    of the hosts it links to. This is the probability that a random walk reaches a blocked seed,
    regardless of how many other hosts link to that seed.

    Args:
        links: A materialized work table of distinct ``source`` and ``target`` host pairs.
        seeds: DataFrame with ``host`` and ``verdict`` columns.
        tolerance: Maximum amount by which any host's exposure may be underestimated.
    """
    _validate_convergence_params(damping, tolerance)
    blocked_hosts = (
        seeds.where(F.col("verdict") == BLOCK).select("host").dropna().distinct()
    )
    deltas = [materialize_work_table(blocked_hosts.withColumn("score", F.lit(1.0)))]
    edges = links.selectExpr("source AS host", "target")
    hot_keys = find_hot_keys(edges, "target")
    weights = edges.groupBy("host").agg((damping / F.count("*")).alias("share"))
    weights = materialize_work_table(weights.join(deltas[0], "host", "left_anti"))
    # Unlike a sum, a mean cannot exceed its largest term, so the maximum score bounds the residual.
    while _residual_bound(deltas[-1], F.max("score"), damping) > tolerance:
        frontier = deltas[-1].withColumnRenamed("host", "target")
        contributions = salted_join(
            edges, frontier, "target", "inner", hot_left=hot_keys
        )
        incoming = (
            contributions.groupBy("host")
            .agg(F.sum("score").alias("score"))
            .join(weights, "host")
        )
        deltas.append(
            materialize_work_table(
                incoming.selectExpr("host", "score * share AS score")
            )
        )
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("host")
        .agg(F.sum("score").alias("exposure"))
    )


def _validate_convergence_params(damping: float, tolerance: float) -> None:
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Propagation ends only with a damping below 1 and a tolerance above 0."
        )


def _residual_bound(delta_df: DataFrame, size: Column, damping: float) -> float:
    """Bound the residual score, assuming each iteration scales ``size`` by at most ``damping``."""
    return (delta_df.agg(size).first()[0] or 0.0) * damping / (1 - damping)


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, group)


def _extract_host(url_col: str) -> Column:
    return _lower_ascii(_url_part(url_col, 1))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null."""
    host, matches = F.col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
    ):
        is_host_match = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(
            F.when(is_host_match & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _majority_verdicts(labelled_df: DataFrame) -> DataFrame:
    def verdict_if_majority(verdict: str) -> Column:
        return F.when(
            2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict
        )

    majority = F.coalesce(verdict_if_majority(ALLOW), verdict_if_majority(BLOCK)).alias(
        "verdict"
    )
    return labelled_df.where(F.col("host") != "").groupBy("host").agg(majority)
