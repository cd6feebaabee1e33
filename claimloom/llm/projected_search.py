"""Task-local nearest neighbour search using a few random projections (Sun et al., 2014).

Gaussian projections are 2-stable: with ``m`` of them, a squared distance is multiplied by a
chi-square variable with ``m`` degrees of freedom. A query therefore visits the leaves of a kd-tree
over the projected points in order of increasing distance, and scores their points using the
original vectors. It stops once a point that would improve its results is sufficiently unlikely to
project further away than the next leaf.

Inner product search is reduced to distance search on the unit sphere. Vectors are divided by the
maximum norm and given an extra first coordinate that brings them to unit norm. Queries are
normalized, with that coordinate set to zero.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.kd_tree import build_tree
from claimloom.llm.ragged import as_lists, flatten, concat_ranges
from claimloom.llm.vectors import paired_dot_products

_LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 128
# Prevents rounding error from pruning a point that ties with the k-th result.
_ROUNDING_TOLERANCE = 1e-9


class QueryBatch(NamedTuple):
    """Query vectors with their ids and projected points.

    Attributes:
        ceilings: Maximum possible inner product, corresponding to distance 0 on the sphere.
        floors: Minimum inner product required of a result, or -inf if not yet known.
    """

    vectors: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    ceilings: np.ndarray
    floors: np.ndarray


def project(vectors: pa.Array, projections: int, seed: int) -> pa.Array:
    """Project non-empty vectors of any dimension onto ``projections`` Gaussian directions."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    directions = np.random.default_rng(seed).normal(size=(lengths.max(), projections))
    terms = values[:, None] * directions[concat_ranges(np.zeros_like(lengths), lengths)]
    points = np.add.reduceat(terms, offsets[:-1]).astype(np.float32)
    return as_lists(points.ravel(), np.arange(len(offsets)) * projections)


def squared_search_radius(
    scores: np.ndarray, max_scores: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the squared projected distance beyond which a better score is unlikely."""
    return quantile * (np.maximum(2 - 2 * scores / max_scores, 0) + _ROUNDING_TOLERANCE)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF for ``dof`` degrees of freedom by bisection."""

    def cdf(x: float) -> float:
        exponents = dof / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1))
            for a in exponents
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class ProjectedIndex:
    """Vector index backed by a kd-tree of projected points. Ties are broken by input order.

    Attributes:
        verified: The number of inner products computed across all searches.
    """

    def __init__(
        self, vectors: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        self._vectors, self._ids = vectors, ids
        self._tree = build_tree(points, _LEAF_POINTS)
        # Store points with shape (leaf, axis, member), padding unused slots with infinity.
        padded = np.vstack([points, np.full_like(points[0], np.inf)])
        self._points = padded[self._tree.members].transpose(0, 2, 1).copy()
        self.verified = 0

    def search(
        self, queries: QueryBatch, k: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` vector indices and inner products, padded with -1 and -inf.

        Vectors with the same id as the query are excluded.
        """
        batch_starts = range(0, len(queries.ids), _QUERY_BATCH_SIZE)
        batches = (
            QueryBatch(*(field[start:][:_QUERY_BATCH_SIZE] for field in queries))
            for start in batch_starts
        )
        indices, scores = zip(*(self._search(batch, k, quantile) for batch in batches))
        return np.vstack(indices), np.vstack(scores)

    def _search(
        self, queries: QueryBatch, k: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors, ids, points, max_scores, min_scores = queries
        indices = np.full((len(ids), k), -1)
        scores = np.full((len(ids), k), -np.inf)
        box_distances = self._tree.box_distances(points)
        for leaves, leaf_distances in zip(
            np.argsort(box_distances, kind="stable").T, np.sort(box_distances).T
        ):
            min_scores = np.maximum(min_scores, scores[:, -1])
            sq_radii = squared_search_radius(min_scores, max_scores, quantile)
            active = np.flatnonzero(leaf_distances < sq_radii)
            if not len(active):
                break
            deltas = self._points[leaves[active]] - points[active, :, None]
            members = self._tree.members[leaves[active]]
            in_radius = (
                np.einsum("qap,qap->qp", deltas, deltas) < sq_radii[active, None]
            )
            i, j = np.nonzero(in_radius & (self._ids[members] != ids[active, None]))
            query_rows, candidates = active[i], members[i, j]
            products = paired_dot_products(
                vectors, self._vectors, query_rows, candidates
            )
            self.verified += len(products)
            meets_min = products >= min_scores[query_rows]
            _merge_top_k(
                indices,
                scores,
                query_rows[meets_min],
                candidates[meets_min],
                products[meets_min],
            )
        return indices, scores


def _merge_top_k(
    indices: np.ndarray,
    scores: np.ndarray,
    query_rows: np.ndarray,
    candidates: np.ndarray,
    candidate_scores: np.ndarray,
) -> None:
    """Merge candidates into the sorted top-k results of the given query rows, in place."""
    updated_rows = np.unique(query_rows)
    k = indices.shape[1]
    query_rows = np.append(np.repeat(updated_rows, k), query_rows)
    candidates = np.append(indices[updated_rows], candidates)
    candidate_scores = np.append(scores[updated_rows], candidate_scores)
    order = np.lexsort((candidates, -candidate_scores, query_rows))
    top_k = order[
        np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    indices[updated_rows], scores[updated_rows] = (
        candidates[top_k],
        candidate_scores[top_k],
    )
