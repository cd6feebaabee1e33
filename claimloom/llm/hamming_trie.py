"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of trie nodes and prunes a pair once the distance between its prefixes
exceeds the threshold. Near the root, node pairs are DataFrame rows. Once both nodes of a pair are
small enough, a single task finishes the traversal. Larger nodes are split further first, so the
work per pair stays bounded regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import repartition_for_compute, materialize_work_table
from claimloom.operators.components import merge_roots
from claimloom.operators.joins import filter_by_keys

_BITS = 64
# Number of trie levels traversed per Spark join.
_STRIDE = 4
# Maximum number of node pairs that a task expands at a time.
_FRONTIER = 2**15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int = 2**14
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The matches of each node pair are reduced to a forest, so even a dense cluster yields no more
    edges per node pair than it has members.

    Args:
        fingerprints: A work table of distinct ``fingerprint`` values.
        node_size: The maximum number of fingerprints in a node passed to a task.

    Returns:
        An edge list with columns ``a`` and ``b``.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(batch["members_a"], batch["members_b"]):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                members = np.union1d(left, right)
                roots = np.arange(len(members))
                for matches in find_hamming_pairs(left, right, max_distance):
                    roots = merge_roots(roots, *np.searchsorted(members, matches))
                non_roots = np.flatnonzero(roots != np.arange(len(members)))
                members = members.view(np.int64)
                yield pa.record_batch(
                    {"a": members[non_roots], "b": members[roots[non_roots]]}
                )

    pairs = reduce(
        DataFrame.union, _small_node_pairs(fingerprints, max_distance, node_size)
    )
    return repartition_for_compute(pairs, "a", "b").mapInArrow(
        build_edges, "a long, b long"
    )


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs of distinct fingerprints within ``max_distance`` as arrays of shape (2, n).

    Runs inside a task. The inputs must be sorted sets that are either equal or disjoint. A trie
    node is represented by the index range of the fingerprints that share its prefix.
    """
    is_self_join = left[0] == right[0]
    zeros_a = _cumulative_zero_counts(left)
    zeros_b = _cumulative_zero_counts(right)
    # Each column is a node pair: left start and stop, right start and stop, and prefix distance.
    stack = [
        (_BITS - 1, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))
    ]
    while stack:
        bit, (start_a, stop_a, start_b, stop_b, prefix_distance) = stack.pop()
        split_a = start_a + zeros_a[bit][stop_a] - zeros_a[bit][start_a]
        split_b = start_b + zeros_b[bit][stop_b] - zeros_b[bit][start_b]
        children = []
        for bit_a, a in enumerate([(start_a, split_a), (split_a, stop_a)]):
            for bit_b, b in enumerate([(start_b, split_b), (split_b, stop_b)]):
                child_distance = prefix_distance + (bit_a ^ bit_b)
                valid = (a[0] < a[1]) & (b[0] < b[1]) & (child_distance <= max_distance)
                valid = np.flatnonzero(
                    valid & (a[0] <= b[0]) if is_self_join else valid
                )
                children.append([values[valid] for values in (*a, *b, child_distance)])
        pairs = np.hstack(children)

        # When both nodes hold a single fingerprint, compare them directly instead of descending.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        candidates = np.stack(
            [left[pairs[0][is_leaf_pair]], right[pairs[2][is_leaf_pair]]]
        )
        distance = np.bitwise_count(candidates[0] ^ candidates[1])
        yield candidates[:, (distance > 0) & (distance <= max_distance)]
        pairs = pairs.compress(~is_leaf_pair, axis=1)
        chunk_starts = range(0, pairs.shape[1], _FRONTIER)
        stack += [
            (bit - 1, pairs[:, start : start + _FRONTIER]) for start in chunk_starts
        ]


def _cumulative_zero_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Return the cumulative count of fingerprints with a 0 at each bit position."""
    counts = np.zeros((_BITS, len(fingerprints) + 1), np.int32)
    for bit in range(_BITS):
        counts[bit, 1:] = np.cumsum(fingerprints & np.uint64(1 << bit) == 0)
    return counts


def _prefix(depth: int) -> Column:
    """Mask a fingerprint to its top ``depth`` bits, which identify its trie node."""
    return F.col("fingerprint").bitwiseAND(F.lit(-(1 << _BITS - depth) if depth else 0))


def _small_node_pairs(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Yield each depth's candidate node pairs that fit ``node_size``, with their fingerprints."""
    pairs = None
    for depth in range(0, _BITS + 1, _STRIDE):
        members = fingerprints.select("fingerprint", _prefix(depth).alias("node"))
        parent = _prefix(max(depth - _STRIDE, 0)).alias("parent")
        nodes = materialize_work_table(members.groupBy(parent, "node").count())
        pairs = materialize_work_table(_child_pairs(pairs, nodes, max_distance))
        small_pairs = pairs.where(F.col("size") <= node_size)
        pairs = pairs.where(F.col("size") > node_size)
        if not depth or not small_pairs.isEmpty():
            member_lists = (
                _filter_members_by_pairs(members, small_pairs)
                .groupBy("node")
                .agg(F.collect_list("fingerprint"))
            )
            small_pairs = small_pairs.join(member_lists.toDF("a", "members_a"), "a")
            yield small_pairs.join(member_lists.toDF("b", "members_b"), "b")
        if pairs.isEmpty():
            return
        fingerprints = (
            materialize_work_table(_filter_members_by_pairs(members, pairs))
            if depth
            else fingerprints
        )


def _child_pairs(
    parents: DataFrame | None, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return child node pairs within ``max_distance``, with the larger node's ``size``."""
    if parents is None:
        return nodes.select("node", "node", "count").toDF("a", "b", "size")
    a, b = F.col("a"), F.col("b")
    return (
        parents.select(a.alias("parent_a"), b.alias("parent_b"))
        .join(nodes.toDF("parent_a", "a", "size_a"), "parent_a")
        .join(nodes.toDF("parent_b", "b", "size_b"), "parent_b")
        .where(F.bit_count(a.bitwiseXOR(b)) <= max_distance)
        .where((F.col("parent_a") != F.col("parent_b")) | (a <= b))
        .select("a", "b", F.greatest("size_a", "size_b").alias("size"))
    )


def _filter_members_by_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the fingerprints whose node appears on either side of any pair."""
    return filter_by_keys(
        members, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node"
    )
