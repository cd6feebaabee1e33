"""Approximate nearest neighbours by inner product, for a set of queries against all embeddings.

The kd-tree from ``projected_search`` is distributed across the cluster. Its upper levels are fitted
on a sample and partition the projected space into cells. Each cell maps to one shard, or several if
it is oversized, and each shard's task builds the lower levels.

Each query first searches one shard of its own cell. Those results initialise the stopping
criterion, which determines the other cells to search and the candidates to verify in them. Queries
routed to a shard are processed in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.columns import chunked_udf
from claimloom.llm.frames import repartition_for_compute, materialize_work_table
from claimloom.llm.kd_tree import KdTree, build_tree
from claimloom.llm.projected_search import (
    ProjectedIndex,
    QueryBatch,
    chi_square_quantile,
    project,
    squared_search_radius,
)
from claimloom.llm.ragged import lengths_to_offsets, concat_ranges
from claimloom.llm.vectors import as_matrix, is_valid_vector
from claimloom.operators.joins import lookup_join

# Maximum sample size for fitting the cells, and minimum sample points per cell. The sample only
# affects how evenly rows are partitioned.
_SAMPLE_POINTS, _LEAST_PER_CELL = 2**18, 16
_PROJECTED_VALUES = 2**16
_TASK_KEYS = ("length", "shard", "block")
_RESULT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Shards:
    """The kd-tree cells and the first shard id of each cell. The methods are used as Arrow UDFs."""

    cells: KdTree
    firsts: np.ndarray
    quantile: float

    def own(self, points: pa.Array, salts: pa.Array) -> pa.Array:
        """Assign each point to one of its cell's shards, selected by its salt."""
        cell_ids = self.cells.leaves_of(as_matrix(points))
        return pa.array(
            self.firsts[cell_ids] + salts.to_numpy() % np.diff(self.firsts)[cell_ids]
        )

    def within_reach(
        self, points: pa.Array, floors: pa.Array, ceilings: pa.Array
    ) -> pa.Array:
        """Return all shards of the cells within each query's search radius."""
        squared_radii = squared_search_radius(
            floors.to_numpy(), ceilings.to_numpy(), self.quantile
        )
        shard_ids = []
        for point, squared_radius in zip(as_matrix(points), squared_radii):
            cell_ids = np.flatnonzero(
                self.cells.box_distances(point[None]) < squared_radius
            )
            shard_ids.append(
                concat_ranges(
                    self.firsts[cell_ids],
                    self.firsts[cell_ids + 1] - self.firsts[cell_ids],
                )
            )
        return pa.array(shard_ids)


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.98,
    shard_values: int = 2**20,
    block_values: int = 2**19,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Only vectors of equal length are compared. A query with fewer than ``k`` candidates
    returns all of them. Ties are broken by the smaller id, and duplicate rows are counted
    separately. Other columns are ignored, and the result is empty if either input is empty.

    Args:
        queries: DataFrame with ``vec_id`` and ``embedding`` columns.
        embeddings: DataFrame with the same columns. Every row is indexed.
        projections: Number of kd-tree dimensions.
        confidence: Minimum probability, over the random projections, of finding a true neighbour.
        shard_values: Approximate maximum number of vector components per embedding shard.
        block_values: Approximate maximum number of vector components per query block.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner
        product of the original vectors in double precision.
    """
    quantile = chi_square_quantile(confidence, projections)
    norm = F.col("norm")
    projector = partial(project, projections=projections, seed=seed)
    project_udf = chunked_udf(projector, "array<float>", _PROJECTED_VALUES)
    max_norm = _filter_valid_vectors(embeddings).agg(F.max(norm)).first()[0] or 1.0
    extra_component = F.sqrt(1 - (norm / max_norm) ** 2)
    index_df = _project_vectors(
        _filter_valid_vectors(embeddings), extra_component, F.lit(max_norm), project_udf
    )
    query_df = _project_vectors(
        _filter_valid_vectors(queries), F.lit(0.0), norm, project_udf
    )

    shards = _build_shards(index_df, shard_values, projections, quantile)
    primary_shard = F.arrow_udf(shards.own, "long")("point", F.xxhash64("row"))
    index_df = index_df.withColumn("shard", primary_shard)
    query_df = query_df.withColumns(
        {"ceiling": norm * max_norm, "floor": F.lit(-np.inf)}
    )
    search = partial(
        _search, index_df, k=k, quantile=quantile, block_values=block_values
    )
    primary_results = materialize_work_table(
        search(query_df.withColumn("shard", primary_shard))
    )

    kth_scores = primary_results.groupBy("row").agg(
        F.when(F.count("*") == k, F.min("score")).alias("last")
    )
    query_df = query_df.join(kth_scores, "row", "left").withColumn(
        "floor", F.greatest("floor", "last")
    )
    candidate_shards = F.arrow_udf(shards.within_reach, "array<long>")(
        "point", "floor", "ceiling"
    )
    secondary_results = search(
        query_df.withColumn(
            "shard", F.explode(F.array_remove(candidate_shards, primary_shard))
        )
    )
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        primary_results.union(secondary_results)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a valid id and vector, and add ``norm``, using scaling to avoid overflow."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).cast(
        "double"
    )
    sum_squares = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + (x / F.col("peak")) ** 2
    )
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
        .select(F.col("vec_id").cast("long"), "embedding", max_abs.alias("peak"))
        .withColumns(
            {"length": F.size("embedding"), "norm": F.col("peak") * F.sqrt(sum_squares)}
        )
        .drop("peak")
    )


def _project_vectors(
    vectors: DataFrame,
    extra_component: Column,
    scale: Column,
    project_udf: Callable[[Column], Column],
) -> DataFrame:
    unit_vector = F.array_prepend(
        F.transform("embedding", lambda x: x / scale), extra_component
    )
    new_columns = {
        "point": project_udf(unit_vector),
        "row": F.monotonically_increasing_id(),
    }
    return materialize_work_table(vectors.withColumns(new_columns))


def _build_shards(
    rows: DataFrame, shard_values: int, projections: int, quantile: float
) -> _Shards:
    row_count, total_values = rows.agg(F.count("*"), F.sum("length")).first()
    sample_df = rows.select("point").sample(
        min(1.0, _SAMPLE_POINTS / max(row_count, 1)), seed=0
    )
    points = sample_df.limit(_SAMPLE_POINTS).toArrow()["point"]
    sample = (
        as_matrix(points, np.float32) if len(points) else np.zeros((1, projections))
    )
    tree = build_tree(
        sample, max(len(sample) * shard_values // (total_values or 1), _LEAST_PER_CELL)
    )

    def assign_cells(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(points)))

    cell_sizes = (
        rows.groupBy(F.arrow_udf(assign_cells, "long")("point")).sum("length").toArrow()
    )
    shard_counts = np.ones(len(tree.members), np.int64)
    shard_counts[cell_sizes[0].to_numpy()] += (
        cell_sizes[1].to_numpy() - 1
    ) // shard_values
    return _Shards(tree, lengths_to_offsets(shard_counts), quantile)


def _search(
    rows: DataFrame, visits: DataFrame, k: int, quantile: float, block_values: int
) -> DataFrame:
    """Return up to ``k`` top matches for each (query, shard) pair in ``visits``."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        queries = QueryBatch(
            *_arrays(block), block["ceiling"].to_numpy(), block["floor"].to_numpy()
        )
        indices, scores = ProjectedIndex(*_arrays(shard)).search(queries, k, quantile)
        i, j = np.nonzero(indices >= 0)
        ids = shard["vec_id"].take(indices[i, j])
        return pa.table(
            [block["row"].take(i), queries.ids[i], ids, scores[i, j]],
            schema=_RESULT_SCHEMA,
        )

    required_blocks = F.ceil(F.sum("length") / block_values).alias("blocks")
    block_counts = materialize_work_table(visits.groupBy("shard").agg(required_blocks))
    num_blocks = F.col("blocks")
    visits, rows = (
        lookup_join(df, block_counts, "shard", "inner") for df in (visits, rows)
    )
    visits = visits.withColumn("block", F.pmod(F.xxhash64("row", "shard"), num_blocks))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    repartitioned = (
        repartition_for_compute(df.drop("blocks"), *_TASK_KEYS) for df in (visits, rows)
    )
    visits, rows = (df.groupBy(*_TASK_KEYS) for df in repartitioned)
    return visits.cogroup(rows).applyInArrow(
        search_shard, from_arrow_schema(_RESULT_SCHEMA)
    )


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = as_matrix(rows["point"], np.float32)
    return as_matrix(rows["embedding"]), rows["vec_id"].to_numpy(), points
