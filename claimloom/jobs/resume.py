"""A batch job that checkpoints its relations to Parquet and can resume after an interruption."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.jobs.layers import RelationBuilder, build_relations
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import create_marker, list_names, store, work_scope


class ResumableBatch:
    """A resumable batch tied to a single input, as-of date and output directory.

    A relation is complete only once its empty marker file ``_complete/<relation>/<run>`` exists.
    The marker is written after the data, and data without a marker is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark, self._folder = spark, output_dir

    def run(self, feeds: Feeds, as_of: date) -> dict[str, DataFrame]:
        """Build any incomplete relations and return all eleven, read from storage."""
        previous_runs = list_names(self._spark, f"{self._folder}/_runs")
        if any(not name.endswith(as_of.isoformat()) for name in previous_runs):
            raise ValueError(
                f"{self._folder} holds a batch as of another day than {as_of}."
            )
        run_id = len(previous_runs) + 1
        create_marker(
            self._spark, f"{self._folder}/_runs/{run_id}-as-of-{as_of.isoformat()}"
        )
        return build_relations(feeds, as_of, keep=partial(self._keep, run_id))

    def built_in_run(self, name: str) -> int | None:
        """Return the ID of the run that completed a relation, or None if it is incomplete."""
        run_ids = list_names(self._spark, f"{self._folder}/_complete/{name}")
        return int(run_ids[0]) if run_ids else None

    def read(self, name: str) -> DataFrame:
        """Read a relation. Raise FileNotFoundError if it is incomplete, even if it has files."""
        if self.built_in_run(name) is None:
            raise FileNotFoundError(f"{name} is not complete in {self._folder}.")
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a relation's data without marking it complete."""
        return store(df, f"{self._folder}/{name}")

    def manifest(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """List each relation returned by ``run`` with the run that built it and its row count."""
        counts = [
            df.agg(
                F.lit(name).alias("relation"),
                F.lit(self.built_in_run(name)).alias("built_in_run"),
                F.count("*").alias("row_count"),
            )
            for name, df in relations.items()
        ]
        return reduce(DataFrame.union, counts)

    @work_scope()
    def _keep(self, run_id: int, name: str, builder: RelationBuilder) -> DataFrame:
        if self.built_in_run(name) is not None:
            return self.read(name)
        stored_df = self.write(name, builder())
        create_marker(self._spark, f"{self._folder}/_complete/{name}/{run_id}")
        return stored_df
