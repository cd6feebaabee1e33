"""Shared pipeline for the predictive models: fit, save, load, score and evaluate."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import alias_columns, all_not_null
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import RunningSum
from claimloom.operators.skew import compact_partitions
from claimloom.sources.storage import materialize, store

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen values.
_NUM_HASHED_FEATURES = 2**14
# Each coefficient is shrunk as if this many additional examples had shown no effect.
_REGULARIZATION_STRENGTH = 4.0


class PredictionTask(ABC):
    """Base class that defines how a model is trained, applied and evaluated for a label."""

    def __init__(self, label: str, prediction: str) -> None:
        self.label, self.prediction = label, prediction

    @abstractmethod
    def summarize(self, train_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Aggregate examples by features into weighted ``target`` rows that give the same fit."""

    @abstractmethod
    def estimator(self, num_examples: float) -> Estimator:
        """Create the estimator for a training set of the given size."""

    @abstractmethod
    def predicted(self) -> Column:
        """Derive the prediction from the fitted model's output columns."""

    @abstractmethod
    def quality(self, scored: DataFrame) -> DataFrame:
        """Compute one row of evaluation metrics from scored, labelled rows."""


class BinaryClassificationTask(PredictionTask):
    """Predicts the positive-class probability of a 0/1 label with logistic regression."""

    def summarize(self, train_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        target = F.col(self.label).cast("double").alias("target")
        return train_df.groupBy(*feature_cols, target).agg(F.count("*").alias("weight"))

    def estimator(self, num_examples: float) -> Estimator:
        # At p = 0.5, an example has a quarter of the Fisher information of a least-squares one.
        reg_param = _REGULARIZATION_STRENGTH / 4 / num_examples
        return LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4)

    def predicted(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def quality(self, scored: DataFrame) -> DataFrame:
        """Compute calibration metrics and the exact ROC AUC, counting ties as half."""
        positives = F.col("hits")
        negatives = F.col("misses")
        probability = F.col(self.prediction)
        counts_by_score = scored.groupBy(
            self.prediction, F.lit(0).alias("everything")
        ).agg(
            F.sum(self.label).alias("hits"),
            F.sum(1 - F.col(self.label)).alias("misses"),
        )
        sorted_counts = SkewAwareGroups.of(
            counts_by_score, "everything", [self.prediction]
        )
        concordant_pairs = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
        row_count = F.sum(positives + negatives)
        return (
            sorted_counts.with_measures(misses_so_far=RunningSum(negatives))
            .rows()
            .agg(
                F.coalesce(row_count, F.lit(0)).alias("labelled_rows"),
                F.try_divide(
                    concordant_pairs, F.sum(positives) * 1.0 * F.sum(negatives)
                ).alias("roc_auc"),
                F.try_divide(
                    F.sum(probability * (positives + negatives)), row_count
                ).alias("mean_prediction"),
                F.try_divide(F.sum(positives), row_count).alias("observed_share"),
            )
        )


class LogLinearRegressionTask(PredictionTask):
    """Predicts a long-tailed target by least squares on ln(label + offset).

    The back-transformed prediction estimates a typical value rather than an outlier-dominated mean.
    """

    def __init__(self, label: str, prediction: str, offset: float = 0.0) -> None:
        super().__init__(label, prediction)
        self._offset = offset

    def summarize(self, train_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        mean_log_label = F.avg(self._logarithm(self.label)).alias("target")
        return train_df.groupBy(*feature_cols).agg(
            mean_log_label, F.count("*").alias("weight")
        )

    def estimator(self, num_examples: float) -> Estimator:
        return LinearRegression(
            regParam=_REGULARIZATION_STRENGTH / num_examples,
            standardization=False,
            tol=1e-4,
        )

    def predicted(self) -> Column:
        return F.greatest(F.exp("prediction") - self._offset, F.lit(0.0))

    def quality(self, scored: DataFrame) -> DataFrame:
        log_error = self._logarithm(self.prediction) - self._logarithm(self.label)
        return scored.agg(
            F.count("*").alias("labelled_rows"),
            F.avg(F.abs(F.col(self.prediction) - F.col(self.label))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(log_error)).alias("mean_absolute_log_error"),
        )

    def _logarithm(self, column: str) -> Column:
        return F.log(F.col(column) + self._offset)


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], task: PredictionTask
) -> PipelineModel:
    """Fit a model on labelled examples with categorical string features.

    Examples are pre-aggregated by feature combination, so the estimator iterates over a table
    whose size does not grow with the data.
    """
    # Two dummy rows with negligible weight keep the fit defined for empty or single-label input.
    dummy_rows = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("target"), F.lit(1e-3).alias("weight")
    )
    weighted_df = task.summarize(train_df, feature_cols).unionByName(
        dummy_rows, allowMissingColumns=True
    )
    weighted_df = compact_partitions(weighted_df)
    [total_weight] = weighted_df.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = (
        task.estimator(total_weight).setLabelCol("target").setWeightCol("weight")
    )
    return Pipeline(stages=[hasher, estimator]).fit(weighted_df)


def score(df: DataFrame, model_path: str, task: PredictionTask) -> DataFrame:
    """Load a saved model and add its prediction to ``df``, which must have the feature columns."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(*df.columns, task.predicted().alias(task.prediction))


def backtest(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    is_train: Column,
    task: PredictionTask,
    output_dir: str,
) -> DataFrame:
    """Fit on the labelled training rows and return keys, label and prediction for the test rows.

    Writes ``model``, ``scores`` and ``quality`` (test set metrics) to ``output_dir``. Rows where
    ``is_train`` is null are excluded from both sets.
    """
    columns = [*keys, task.label, *alias_columns(features), is_train.alias("is_past")]
    examples = materialize(df.select(columns))
    train_df = examples.where(F.col("is_past") & all_not_null(task.label))
    fit(train_df, list(features), task).write().overwrite().save(f"{output_dir}/model")

    predictions = score(examples.where(~F.col("is_past")), f"{output_dir}/model", task)
    scores = store(
        predictions.select(*keys, task.label, task.prediction), f"{output_dir}/scores"
    )
    store(task.quality(scores.where(all_not_null(task.label))), f"{output_dir}/quality")
    return scores
