"""Size estimation and hot-key detection for skewed data.

Size estimates and hot keys affect only how work is partitioned. False negatives and false positives
do not change the result, so a small sample is enough to detect hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.storage import (
    largest_source_bytes,
    largest_source_rows,
    materialize,
)

ROWS_PER_TASK_SETTING = "spark.claimloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Roughly the size of a compressed log row.
_STORED_BYTES_PER_ROW = 24
# Broadcast threshold as a multiple of the task size: by default, one million rows and 24 MB.
_BROADCAST_TASKS = 4
# Expected number of sampled rows for a key with ``rows_per_task`` rows.
_SAMPLED_ROWS_PER_TASK = 100
# A key is hot only if it would fill more than 1/2 of an average shuffle partition. This caps the
# number of hot keys at 2 per partition, regardless of data size.
_HOT_KEYS_PER_PARTITION = 2
# Task count for a key at the hot-key threshold. Larger keys get proportionally more tasks.
_MIN_TASKS = 4
# Maximum tasks per configured shuffle partition when a shuffle is sized from its input.
_MAX_TASKS_PER_PARTITION = 8


def rows_per_task(spark: SparkSession) -> int:
    """Return how many rows of one key a task can process without skew handling."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def bytes_per_task(spark: SparkSession) -> int:
    """Estimate the on-disk size of ``rows_per_task`` rows."""
    return rows_per_task(spark) * _STORED_BYTES_PER_ROW


def is_small(df: DataFrame) -> bool:
    """Check whether every source of ``df`` fits in a single task. Does not trigger a Spark job.

    Byte size alone is not enough, since millions of duplicate rows compress to almost nothing.
    """
    spark = df.sparkSession
    within_byte_limit = largest_source_bytes(df) <= bytes_per_task(spark)
    return within_byte_limit and largest_source_rows(df) <= rows_per_task(spark)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed for the largest source of ``df``. Does not trigger a Spark job."""
    spark = df.sparkSession
    max_tasks = _MAX_TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    tasks_by_bytes = largest_source_bytes(df) / bytes_per_task(spark)
    tasks_by_rows = largest_source_rows(df) / rows_per_task(spark)
    return min(
        math.ceil(
            tasks_by_bytes
            if math.isinf(tasks_by_rows)
            else max(tasks_by_bytes, tasks_by_rows)
        ),
        max_tasks,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the broadcast byte and row limits."""
    spark = df.sparkSession
    within_byte_limit = largest_source_bytes(df) <= _BROADCAST_TASKS * bytes_per_task(
        spark
    )
    return within_byte_limit and df.count() <= _BROADCAST_TASKS * rows_per_task(spark)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Materialize and coalesce to as few partitions as needed, for iterative model training."""
    materialized_df = materialize(df)
    return materialized_df.coalesce(
        materialized_df.count() // rows_per_task(df.sparkSession) + 1
    )


@dataclass(frozen=True)
class HotKeys:
    """A column's hot keys, which may include null, and the number of tasks each one needs."""

    column: str
    tasks: Mapping[Hashable, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def matches(self) -> Column:
        """Return a predicate matching hot-key rows. It is never null and supports Parquet pushdown."""
        key_col = F.col(self.column)
        in_hot_keys = key_col.isin([key for key in self.tasks if key is not None])
        return (
            in_hot_keys | key_col.isNull()
            if None in self.tasks
            else in_hot_keys & key_col.isNotNull()
        )

    def task_count(self) -> Column:
        """Return the number of tasks needed for each row's key, or 1 for non-hot keys."""
        count = F.when(F.isnull(self.column), self.tasks.get(None, 1))
        entries = [
            F.lit(x)
            for entry in self.tasks.items()
            if entry[0] is not None
            for x in entry
        ]
        if entries:
            count = count.when(
                self.matches(), F.create_map(*entries)[F.col(self.column)]
            )
        return count.otherwise(1)

    def without(self, other: HotKeys) -> HotKeys:
        """Return these hot keys, excluding those in ``other``."""
        return HotKeys(
            self.column, {k: n for k, n in self.tasks.items() if k not in other.tasks}
        )


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Sample a column to detect keys that would skew a shuffle. Triggers one Spark job.

    A hot key has more than ``rows_per_task`` rows and fills over half of an average partition.
    """
    if is_small(df):
        return HotKeys(column)
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    samples_per_task = min(rows_per_task(spark), _SAMPLED_ROWS_PER_TASK)
    # The rollup adds a grand total row for the sample, which sorts first.
    top_counts = (
        df.select(F.col(column).alias("key"))
        .sample(fraction=samples_per_task / rows_per_task(spark), seed=0)
        .rollup("key")
        .agg(F.grouping("key").alias("is_total"), F.count("*").alias("sampled"))
        .where(F.col("sampled") > samples_per_task)
        .orderBy(F.desc("is_total"), F.desc("sampled"))
        .take(1 + max_hot_keys)
    )
    if not top_counts:
        return HotKeys(column)
    total, *candidates = top_counts
    threshold = max(samples_per_task, total.sampled / max_hot_keys)
    tasks_by_key = {
        candidate.key: min(
            math.ceil(_MIN_TASKS * candidate.sampled / threshold), num_partitions
        )
        for candidate in candidates
        if candidate.sampled > threshold
    }
    return HotKeys(column, tasks_by_key)
