"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.components import connected_components
from claimloom.operators.joins import salted_join
from claimloom.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Vector elements packed into each shuffled row, to amortize the per-row overhead.
_NUMBERS_PER_ROW = 32


def materialize_work_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately clean up its shuffle files.

    Joining two such tables uses a plain shuffle on each side, so adaptive query execution (AQE)
    can split skewed partitions.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_component_ids(
    rows: DataFrame, node: str, links: DataFrame, id_col: str
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` value in each row's connected component.

    Joins are salted to handle skew from nodes with many rows and components with many nodes.

    Args:
        rows: A materialized work table. Multiple rows may share a node.
        links: Edges between nodes, in columns ``a`` and ``b``.
    """
    node_min_df = materialize_work_table(
        rows.groupBy(node).agg(F.min(id_col).alias("_least"))
    )
    components_df = connected_components(links).select("node", "component")
    components_df = materialize_work_table(components_df.toDF(node, "_component"))
    component_min_df = (
        components_df.join(node_min_df, node).groupBy("_component").agg(F.min("_least"))
    )
    component_min_df = materialize_work_table(
        component_min_df.toDF("_component", "_lowest")
    )
    ids_df = node_min_df.join(
        salted_join(components_df, component_min_df, "_component", "inner"),
        node,
        "left",
    ).select(node, F.coalesce("_lowest", "_least").alias("component_id"))
    return salted_join(rows, materialize_work_table(ids_df), node, "inner")


def sum_over_partitions(
    rows: DataFrame,
    reduce_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition to a vector of length ``size`` and return the element-wise sum.

    The sum is computed in a shuffle, so the driver collects only one vector regardless of the
    number of partitions.
    """
    value_cols = [f"value_{index}" for index in range(_NUMBERS_PER_ROW)]
    shape = -(-size // len(value_cols)), len(value_cols)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.ravel(reduce_partition(batches))
        packed = np.zeros(shape)
        packed.ravel()[: len(vector)] = vector
        positions = np.flatnonzero(packed.any(axis=1))
        yield pa.record_batch(
            [positions, *packed[positions].T.copy()], ["position", *value_cols]
        )

    schema = ", ".join(["position long", *(f"{name} double" for name in value_cols)])
    sums = (
        rows.mapInArrow(compute_partial_sums, schema)
        .groupBy("position")
        .sum(*value_cols)
        .toArrow()
    )
    positions, *columns = (column.to_numpy() for column in sums.columns)
    total = np.zeros(shape)
    total[positions] = np.column_stack(columns)
    return total.ravel()[:size]
