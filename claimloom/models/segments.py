"""Claim handling segments: k-means on each claim's step count, duration and request counts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimloom.functions.aggregates import has_multiple_values, weighted_mean
from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import days_between
from claimloom.operators.skew import compact_partitions
from claimloom.plans.rollups import log_totals
from claimloom.sources.storage import materialize, run_concurrently, store

MEASURES = ("steps", "span_days", "action_count", "doc_count")
_NUM_RESTARTS = 4


def _compute_handling_measures(log: DataFrame) -> DataFrame:
    return (
        log_totals(log)
        .where(all_not_null("first_transition_ts"))
        .select(
            "claim_id",
            F.col("total_steps_count").cast("int").alias("steps"),
            days_between("first_transition_ts", "last_transition_ts").alias(
                "span_days"
            ),
            F.col("cnt_action_required_status").alias("action_count"),
            F.col("cnt_doc_missing_status").alias("doc_count"),
        )
    )


def _compute_scaling_stats(measures: DataFrame) -> DataFrame:
    """Return one row with the mean and stddev of each measure's log1p (null stddev if constant)."""

    def compute_moments(name: str) -> Column:
        stddev = F.when(has_multiple_values(name), F.stddev_pop(F.log1p(name)))
        return F.struct(
            F.avg(F.log1p(name)).alias("mean"), stddev.alias("spread")
        ).alias(name)

    return measures.agg(*map(compute_moments, MEASURES))


def _scaled_features(scaling_stats: Row) -> Column:
    scaled = [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling_stats.asDict().items()
    ]
    return F.array(*scaled)


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit with several seeds and keep the lowest-cost model, to avoid a poor local optimum."""
    # Initialization may find only one new centroid per step, and the fit fails with too few.
    estimator = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=50, weightCol="count"
    )
    fit_jobs = {
        str(seed): partial(estimator.fit, points, {estimator.seed: seed})
        for seed in range(_NUM_RESTARTS)
    }
    models = run_concurrently(points.sparkSession, fit_jobs).values()
    return min(models, key=lambda model: model.summary.trainingCost)


def _compute_ordered_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the cluster centroids, sorted by ascending mean ``span_days``."""
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return [[0.0] * len(MEASURES)]
    model = _fit_best_kmeans(points, num_clusters)
    by_cluster = model.transform(points).groupBy("prediction")
    mean_spans = by_cluster.agg(weighted_mean("span_days", "count").alias("span"))
    sorted_clusters = mean_spans.orderBy("span", "prediction").take(num_clusters)
    return [model.clusterCenters()[row.prediction].tolist() for row in sorted_clusters]


def _nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a point."""
    squared_distances = F.array(
        *(
            sum((point[axis] - x) ** 2 for axis, x in enumerate(centroid))
            for centroid in centroids
        )
    )
    return F.array_position(squared_distances, F.array_min(squared_distances)).cast(
        "int"
    )


def claim_handling_segments(
    log: DataFrame, output_dir: str, num_segments: int = 5
) -> DataFrame:
    """Assign each logged claim to a segment, numbered from fastest to slowest.

    Claims with identical measures are clustered as one weighted point, so k-means iterates over a
    small table. Writes ``scaling`` and ``centres`` (in scaled units) to ``output_dir``.
    """
    measures = materialize(_compute_handling_measures(log))
    scaling_stats = store(_compute_scaling_stats(measures), f"{output_dir}/scaling")
    features = _scaled_features(scaling_stats.first())
    points = compact_partitions(measures.groupBy(*MEASURES).count().orderBy(*MEASURES))
    centroids = _compute_ordered_centres(
        points.withColumn("features", array_to_vector(features)), num_segments
    )

    indexed_centroids = scaling_stats.select(F.posexplode(F.lit(centroids)))
    store(
        indexed_centroids.selectExpr("pos + 1 AS segment", "col AS centre"),
        f"{output_dir}/centres",
    )
    return measures.withColumn("segment", _nearest_centroid(features, centroids))
