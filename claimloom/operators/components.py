"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import salted_join
from claimloom.operators.skew import find_hot_keys, rows_per_task
from claimloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with a representative node of its connected component.

    Each iteration contracts every node into a pseudo-randomly chosen neighbour, which removes a
    constant fraction of the nodes even on a long path. Iteration stops once the remaining edge
    count fits in a single task.

    Args:
        edges: Pairs of non-null string or integer node IDs, in the columns ``a`` and ``b``.

    Returns:
        A DataFrame with the columns ``node`` and ``component``.
    """
    max_edges = rows_per_task(edges.sparkSession)
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edges.count() > max_edges:
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        edges = _normalize_edges(_relabel_nodes(edges, contractions[-1], "a", "b"))

    labels = _label_components_in_single_task(edges)
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, materialize(labels), "component")
    return labels


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add ``src``-``dst`` edges by local union-find; return each node's smallest connected node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where(F.col("a") != F.col("b")).distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(column, F.lit(seed)), F.col(column).alias("node"))
        for column in "ab"
    ]
    return materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *node_cols: str) -> DataFrame:
    """Replace the nodes in ``node_cols`` with their labels, leaving unlabelled nodes unchanged."""
    result = df
    for column in node_cols:
        lookup = labels.select(
            F.col("node").alias(column), F.col("component").alias("label")
        )
        joined = salted_join(result, lookup, column, hot_left=find_hot_keys(df, column))
        result = joined.withColumn(column, F.coalesce("label", column)).drop("label")
    return result.select(df.columns)


def _label_components_in_single_task(edges: DataFrame) -> DataFrame:
    def label_components(pdf: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat([pdf["a"], pdf["b"]]), sort=True)
        roots = merge_roots(np.arange(len(nodes)), *np.split(codes, 2))
        return pd.DataFrame({"node": nodes, "component": nodes[roots]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInPandas(
        label_components, f"node {node_type}, component {node_type}"
    )
