"""Near-duplicate detection for embeddings, by cosine similarity within each label.

Each unit vector is quantized to int8 codes and a scale, with a known L2 quantization error. By
Cauchy-Schwarz, the dot product of two quantized vectors with errors ``e`` and ``f`` is within
``e + f + e * f`` of their cosine similarity. Tiled multiplication of the codes therefore decides
nearly all pairs. Only pairs whose error bounds straddle the threshold are recomputed in double
precision, so the result is exact.

Exact duplicates are collapsed into one vector with a count before comparison. Each label is split
into blocks of bounded size, and each pair of its blocks is one unit of work. Tasks return link
counts and a union-find forest rather than matching pairs. Compute cost is still quadratic in label
size, so very large datasets should use fine-grained labels, such as cluster IDs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import (
    repartition_for_compute,
    with_component_ids,
    materialize_work_table,
)
from claimloom.llm.vectors import (
    as_matrix,
    is_valid_vector,
    paired_dot_products,
    normalize_rows,
)
from claimloom.operators.components import merge_roots
from claimloom.operators.joins import lookup_join, salted_join, with_group_values

_MAX_QUANTIZED_VALUE = 127
_TILE_ROWS = 512
# Allows for float32 rounding error in the scaled dot products and their bounds.
_ROUNDING_TOLERANCE = 1e-5


class QuantizedTile(NamedTuple):
    """Unit vectors and their int8 codes. ``errors`` is the norm of ``units - codes * scales``."""

    units: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantize(vectors: np.ndarray) -> QuantizedTile:
    """Normalize vectors and quantize them to int8 with a per-vector scale."""
    unit_vectors = normalize_rows(vectors)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTIZED_VALUE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1, keepdims=True)
    return QuantizedTile(
        unit_vectors, codes, scales.astype(np.float32), errors.astype(np.float32)
    )


def cosine_bounds(
    left: QuantizedTile, right: QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated cosine similarity and its error bound for every pair."""
    # Float matmul is fast, and exact for integers below 2**24 (float32) or 2**53 (float64).
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    estimate = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    estimate *= left.scales
    estimate *= right.scales.T
    return estimate, (1 + left.errors) * (1 + right.errors.T) - (
        1 - _ROUNDING_TOLERANCE
    )


def compute_similarity_mask(
    left: QuantizedTile, right: QuantizedTile, threshold: float
) -> np.ndarray:
    """Return a boolean mask of the pairs whose cosine similarity is at least ``threshold``."""
    estimate, margin = cosine_bounds(left, right)
    is_similar = estimate - margin >= threshold
    i, j = np.divmod(
        np.flatnonzero((estimate + margin >= threshold) & ~is_similar), len(right.units)
    )
    is_similar[i, j] = paired_dot_products(left.units, right.units, i, j) >= threshold
    return is_similar


def near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.93, block_values: int = 2**21
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Two vectors are linked if they have the same label and dimension and their cosine similarity is
    at least ``threshold``. Null vectors, zero vectors, vectors with null or non-finite elements and
    rows with a null label are never linked. Each row counts as a separate vector, so duplicate rows
    link to each other. Null IDs are ignored when choosing a component's minimum ID, unless it has
    no other. Extra columns are ignored, and empty input produces empty output.

    Args:
        embeddings_df: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        block_values: Approximate number of vector elements per block. Does not affect results.

    Returns:
        DataFrame with ``vec_id``, ``n_links`` (the number of other rows linked directly),
        ``component_id`` (the minimum ID in the row's connected component, including its own) and
        ``kept`` (whether ``vec_id`` equals ``component_id``).
    """
    if threshold > 1:
        raise ValueError("No cosine exceeds 1.")
    is_comparable = is_valid_vector("embedding") & F.col("label").isNotNull()
    vector = F.when(is_comparable, F.col("embedding")).alias("vector")
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize_work_table(
        embeddings_df.select(row_id, "vec_id", "label", vector)
    )
    distinct_df = materialize_work_table(
        rows.dropna(subset="vector")
        .groupBy("label", "vector")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, threshold)

    group_keys = ("label", "length", "low", "high")
    matches_df = materialize_work_table(
        repartition_for_compute(
            _explode_block_pairs(distinct_df, block_values), *group_keys
        )
        .groupBy(*group_keys)
        .applyInArrow(compare_block_pair, "node long, root long, links long")
    )
    edges_df = matches_df.select("node", "root").toDF("a", "b")
    components_df = with_component_ids(
        materialize_work_table(_assign_nodes(rows, distinct_df)),
        "node",
        edges_df,
        "vec_id",
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    return lookup_join(
        materialize_work_table(components_df), link_counts_df, "node"
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _assign_nodes(rows: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Look up each row's ``node`` and ``copies``, salting heavily duplicated vectors for skew."""
    join_keys = ("label", "vector")
    hashed_dfs = (
        df.withColumn("digest", F.xxhash64(*join_keys)) for df in (rows, distinct_df)
    )
    return salted_join(*hashed_dfs, "digest", more_keys=join_keys).selectExpr(
        "vec_id", "coalesce(node, row) AS node", "coalesce(copies, 1) AS copies"
    )


def _explode_block_pairs(vectors_df: DataFrame, block_values: int) -> DataFrame:
    """Replicate each vector per block of its label, keyed by block pair (``low``, ``high``)."""
    vectors_df = vectors_df.withColumn("length", F.size("vector"))
    num_blocks = F.least(F.ceil(F.sum("length") / block_values), F.count("*")).alias(
        "blocks"
    )
    block_counts_df = vectors_df.groupBy("label", "length").agg(num_blocks)
    block_id = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_block_id = F.col("other")
    return (
        with_group_values(vectors_df, block_counts_df, ["label", "length"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *("label", "length", "node", "copies", "vector"),
            F.least(block_id, other_block_id).alias("low"),
            F.greatest(block_id, other_block_id).alias("high"),
            (block_id > other_block_id).alias("is_high"),
        )
    )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and union-find root of vectors matched in a block or across two."""
    block_pair = block_pair.sort_by("is_high")
    vectors = as_matrix(block_pair["vector"])
    split_index = np.count_nonzero(~block_pair["is_high"].to_numpy())

    def build_tiles(
        block_start: int, block_stop: int
    ) -> list[tuple[int, QuantizedTile]]:
        starts = range(block_start, block_stop, _TILE_ROWS)
        return [
            (start, quantize(vectors[start:block_stop][:_TILE_ROWS]))
            for start in starts
        ]

    left_tiles = build_tiles(0, split_index)
    right_tiles = (
        left_tiles
        if block_pair["low"][0] == block_pair["high"][0]
        else build_tiles(split_index, len(block_pair))
    )
    nodes = block_pair["node"].to_numpy()
    copy_counts = block_pair["copies"].to_numpy()
    link_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for left_start, left in left_tiles:
        for right_start, right in right_tiles:
            if left_start <= right_start:
                is_similar = compute_similarity_mask(left, right, threshold)
                match_indices = np.flatnonzero(
                    np.triu(is_similar, 1) if left is right else is_similar
                )
                i, j = np.divmod(match_indices, is_similar.shape[1])
                i, j = i + left_start, j + right_start
                np.add.at(link_counts, np.append(i, j), copy_counts[np.append(j, i)])
                roots = merge_roots(roots, i, j)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
