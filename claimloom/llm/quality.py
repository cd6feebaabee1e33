"""Quality classifier: kernel ridge regression on document statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are accumulated per partition, so training uses every labelled document and solves only one
fixed-size system. Isotonic regression then maps ridge scores to the observed fraction of good
documents. It is fitted on leave-one-out scores, which are as uncertain as those of unseen data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.columns import chunked_udf, to_utf8_bytes
from claimloom.llm.frames import sum_over_partitions, materialize_work_table
from claimloom.llm.ragged import as_lists, flatten
from claimloom.llm.text_statistics import STATISTICS, compute_text_statistics
from claimloom.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.3

# Lower bound on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_STDDEV = 0.05
# Bin width and clipping range for ridge scores, which bound the size of the calibration histogram.
_SCORE_STEP, _SCORE_RANGE = 1 / 1024, (-2.0, 3.0)
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier feature map that approximates a Gaussian kernel, with a trailing bias term."""

    frequencies: np.ndarray

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ridge score to probability."""

    features: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good quality. Runs inside a task."""
        batches = (
            texts[start:][:_ROW_BATCH_SIZE]
            for start in range(0, len(texts), _ROW_BATCH_SIZE)
        )
        raw_scores = np.concatenate(
            [
                self.features(_compute_statistics_matrix(batch)) @ self.weights
                for batch in batches
            ]
        )
        return pa.array(
            np.interp(raw_scores, self.ridge_scores, self.chances).clip(0, 1)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 2.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model using only the full text of each labelled document.

    Labels with a null id or value are ignored, and multiple labels for one id are averaged. Null
    text is treated as empty, and documents are not deduplicated. Other columns are ignored. With no
    training examples, every text scores 0.5.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``quality`` (1 for good, 0 for bad) columns.
        num_frequencies: The number of random Fourier frequencies.
        bandwidth: The kernel bandwidth, as a typical difference in standard deviations.
        l2_penalty: The ridge regularization strength.
    """
    examples = materialize_work_table(_build_training_examples(docs, labels))
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    scale = np.fmax(np.array(stddevs.first(), float), _MIN_STDDEV) * np.sqrt(
        len(STATISTICS)
    )
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), num_frequencies)
    )
    feature_map = FourierMap(directions / (bandwidth * scale[:, None]))

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((feature_map.size + 1, feature_map.size))
        for x, y in _iter_feature_batches(batches, feature_map):
            sums += np.column_stack([x, y]).T @ x
        return sums

    sums = sum_over_partitions(
        examples, accumulate_normal_equations, (feature_map.size + 1) * feature_map.size
    )
    *gram, moments = sums.reshape(-1, feature_map.size)
    # Invert by eigendecomposition, since OpenBLAS's threaded LU can hang after a fork.
    gram_inverse = np.linalg.pinv(
        gram + l2_penalty * np.eye(feature_map.size), hermitian=True
    )
    weights = gram_inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, gram_inverse, weights),
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text is good quality. Null text is treated as empty."""
    return chunked_udf(model.score, "double")(to_utf8_bytes(text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``. Requires no shuffle."""
    return docs.where(quality_score("text", model) >= threshold)


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ordered bin means by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(num_bins), total / count) for total, count, num_bins in pools]
    )


def _compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([compute_text_statistics(text) for text in texts.tolist()])


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return as_lists(
            _compute_statistics_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    valid_labels = labels.select("doc_id", "quality").dropna()
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    statistics_col = chunked_udf(compute_statistics, "array<double>")(
        to_utf8_bytes("text")
    ).alias("statistics")
    labelled_docs = lookup_join(
        docs.select("doc_id", "text"), targets, "doc_id", "inner"
    )
    return labelled_docs.select(statistics_col, "target")


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            statistics, targets = batch.slice(start, _ROW_BATCH_SIZE).columns
            yield feature_map(
                flatten(statistics)[0].reshape(len(targets), -1)
            ), targets.to_numpy()


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierMap,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def bin_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for x, y in _iter_feature_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", x @ gram_inverse, x)
            scores = np.clip(
                (x @ weights - leverage * y) / (1 - leverage), *_SCORE_RANGE
            )
            yield pa.record_batch({"bin": np.rint(scores / _SCORE_STEP), "target": y})

    histogram = (
        examples.mapInArrow(bin_leave_one_out_scores, "bin double, target double")
        .groupBy("bin")
        .agg(F.sum("target"), F.count("*"))
        .toArrow()
    )
    if not len(histogram):
        return np.zeros(1), np.full(1, 0.5)
    bins, sums, counts = (
        column.to_numpy() for column in histogram.sort_by("bin").columns
    )
    return bins * _SCORE_STEP, isotonic_fit(sums, counts)
