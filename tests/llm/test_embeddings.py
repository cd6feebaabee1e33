"""Test nearest-neighbour search and near-duplicate detection against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import embedding_dedup, queries
from claimloom.llm.embedding_dedup import (
    cosine_bounds,
    near_duplicate_vectors,
    quantize,
)
from claimloom.llm.neighbours import nearest_neighbours
from claimloom.llm.projected_search import (
    ProjectedIndex,
    QueryBatch,
    chi_square_quantile,
    project,
)
from claimloom.llm.vectors import as_matrix, normalize_rows
from tests.llm.corpus import min_reachable_ids, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def _make_embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(make_df(spark, schema, rows))


def _recall(neighbour_ids, products, k):
    top_k = np.argsort(-products)[:, :k]
    return np.mean(
        [
            len(np.intersect1d(actual, expected)) / k
            for actual, expected in zip(neighbour_ids, top_k)
        ]
    )


@pytest.mark.parametrize(
    ("chance", "degrees", "value"), [(0.95, 1, 3.8415), (0.99, 12, 26.217)]
)
def test_chi_square_quantiles_match_published_tables(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-3)


def _make_clustered_vectors(count, num_clusters):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(count, 48)))
    return normalize_rows(
        vectors[rng.integers(num_clusters, size=count)] + 0.2 * vectors
    )


@pytest.mark.parametrize(("centres", "most_verified"), [(8000, 1.0), (100, 0.1)])
def test_search_has_high_recall_and_stops_early_on_clustered_data(
    centres, most_verified
):
    vectors = _make_clustered_vectors(8000, centres)
    ids = np.arange(8000)
    points = as_matrix(project(pa.array(list(vectors)), 12, seed=0))
    index = ProjectedIndex(vectors, ids, points)
    batch = QueryBatch(
        vectors[:150], ids[:150], points[:150], np.ones(150), np.full(150, -np.inf)
    )
    neighbour_ids, _ = index.search(batch, 20, chi_square_quantile(0.98, 12))
    products = vectors[:150] @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert _recall(neighbour_ids, products, 20) >= 0.97
    assert index.verified < most_verified * products.size


@pytest.mark.parametrize("spread_of_lengths", [0.0, 1.0])
def test_recall_stays_high_across_many_cells(spark, spread_of_lengths):
    norms = np.random.default_rng(1).lognormal(0, spread_of_lengths, (3000, 1))
    vectors = _make_clustered_vectors(3000, 30) * norms
    df = _make_embeddings(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(df.where("vec_id < 100"), df, shard_values=48 * 100)
    products = vectors[:100] @ vectors.T
    np.fill_diagonal(products, -np.inf)
    ranked_ids = [vec_id for _, _, vec_id, _ in sorted(collect_tuples(actual))]
    assert _recall(np.reshape(ranked_ids, (100, 20)), products, 20) >= 0.97


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    vectors = [[1, 0], [2, 0], [2, 5], [-1, 0], [1, 1, 1], *INVALID_VECTORS]
    df = _make_embeddings(spark, [*enumerate(vectors), (2, [2, 5]), (None, [9, 9])])
    actual = nearest_neighbours(df.where("vec_id NOT IN (1, 2, 3)"), df, shard_values=4)
    assert_same_rows(
        actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 2, 2.0), (0, 4, 3, -1.0)]
    )


def test_returns_smallest_ids_for_duplicates_across_shards_and_blocks(spark):
    df = _make_embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(1500)])
    query_df = df.where("vec_id IN (1, 700)")
    actual = nearest_neighbours(query_df, df, k=2, shard_values=2000, block_values=3)
    assert_same_rows(
        actual.drop("score"), [(1, 1, 0), (1, 2, 2), (700, 1, 0), (700, 2, 1)]
    )


def test_nearest_neighbours_query_has_high_recall_on_sample_data(
    spark, large_sample_dir
):
    rows = sorted(
        collect_tuples(queries.read_table(spark, large_sample_dir, "embeddings"))
    )
    vectors = np.array([row[1] for row in rows])
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    results = sorted(
        collect_tuples(queries.nearest_neighbours(spark, large_sample_dir))
    )
    query_ids, ranks, neighbour_ids, scores = zip(*results)
    assert ranks == tuple(range(1, 21)) * len(vectors[::20])
    assert scores == pytest.approx(products[query_ids, neighbour_ids], abs=1e-12)
    assert _recall(np.reshape(neighbour_ids, (-1, 20)), products[::20], 20) >= 0.95


@pytest.mark.parametrize("length", [2, 64, 1500])
def test_quantized_cosine_is_within_error_bound(length):
    rng = np.random.default_rng(length)
    vectors = np.vstack(
        [rng.standard_cauchy((200, length)) * 1e200, rng.random((200, length))]
    )
    tile = quantize(vectors)
    estimate, margin = cosine_bounds(tile, tile)
    assert tile.codes.dtype == np.int8
    assert (np.abs(estimate - tile.units @ tile.units.T) <= margin).all()
    assert np.median(margin) < 0.1


def test_near_duplicates_match_brute_force_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(200, 4)), np.tile([1.0, 2, 3, 4], (100, 1))])
    ids = rng.permutation(300).tolist()
    labels = rng.integers(2, size=300)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    df = _make_embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    expected = zip(
        ids, (adjacency.sum(axis=1) - 1).tolist(), min_reachable_ids(ids, adjacency)
    )
    actual = near_duplicate_vectors(df, block_values=200)
    assert_same_rows(actual, [(*row, row[0] == row[2]) for row in expected])


def test_handles_edge_case_vectors_and_cosines_near_threshold(spark):
    above, below = (
        [cosine, math.sqrt(1 - cosine**2)] for cosine in (0.93 + 1e-9, 0.93 - 1e-9)
    )
    rows = [
        (1, [1, 0], 1),
        (2, above, 1),
        (3, [1, 0], 2),
        (4, below, 2),
        (5, [1, 0, 0], 1),
    ]
    rows += [
        (6, [1, 0]),
        (7, [1, 0]),
        (8, [1, 1], 3),
        (8, [1, 1], 3),
        (None, [2, 2], 3),
    ]
    rows += [(10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    singletons = [(n, 0, n, True) for n in [3, 4, 5, 6, 7, *range(10, 22)]]
    duplicates = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(8, 2, 8, True)] * 2,
        (None, 2, 8, False),
    ]
    assert_same_rows(
        near_duplicate_vectors(_make_embeddings(spark, rows)), singletons + duplicates
    )


def test_empty_embeddings_return_no_rows(spark):
    empty_df = _make_embeddings(spark, [])
    assert near_duplicate_vectors(empty_df).collect() == []
    assert (
        nearest_neighbours(_make_embeddings(spark, [(0, [1.0])]), empty_df).collect()
        == []
    )
