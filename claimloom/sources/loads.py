"""Parquet tables maintained through numbered incremental loads.

Each load writes its own directory, followed by an empty commit marker. Readers see only committed
loads, and replaying a committed load is a no-op, so a restarted job neither loses nor duplicates
rows. Each table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.joins import lookup_join, null_safe_join
from claimloom.operators.skew import bytes_per_task, materialize_if_needed
from claimloom.sources.storage import (
    create_marker,
    exists,
    largest_source_bytes,
    list_names,
    work_scope,
    write_table,
)

LAST_LOAD = "last_load"
_CLEARS_KEY = "_clears_key"
# Keys are hashed into this many buckets. A load has one partition directory per bucket range.
_NUM_BUCKETS = 2**16
_BUCKET_RANGE = "slots"
_POSITION_IN_LOAD = "_place_in_load"


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), _NUM_BUCKETS)


def _is_adaptive(spark: SparkSession) -> bool:
    """Return whether AQE is enabled. Spark disables it for stateful streaming micro-batches."""
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


class KeyBuckets:
    """The hash buckets of a set of keys, computed lazily for partition pruning."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows, self._key = rows, key

    def may_lie_in(self, partition_dir: str) -> bool:
        """Return whether any key hashes into the partition's bucket range."""
        start, stop = map(int, partition_dir.rpartition("=")[2].split("-"))
        if stop - start == _NUM_BUCKETS:
            return True
        return bisect_left(self._slots, start) < bisect_left(self._slots, stop)

    @cached_property
    def _slots(self) -> list[int]:
        return sorted(
            bucket
            for (bucket,) in self._rows.select(_hash_bucket(self._key))
            .distinct()
            .collect()
        )


class AppendOnlyTable:
    """An append-only table containing the rows of all committed loads.

    If ``key`` is set, each load is hash-partitioned by that key, so key lookups read only the
    matching partitions. The partition count scales with the load size, up to the session's number
    of shuffle partitions. If ``keys_repeat`` is set, tasks pre-sort their rows by key to reduce
    the shuffle size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        keys_repeat: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._keys_repeat = keys_repeat
        self._schema: StructType | None = None

    def loads(self) -> list[int]:
        """Return the IDs of committed loads in ascending order."""
        return sorted(map(int, list_names(self._spark, f"{self._path}/_complete")))

    def has(self, load_id: int) -> bool:
        """Return whether a load has been committed."""
        return exists(self._spark, f"{self._path}/_complete/{load_id}")

    def append(self, load_id: int, rows: DataFrame) -> None:
        """Write and commit a load, unless it is already committed."""
        if not self.has(load_id):
            (self._write_divided if self._key else write_table)(
                rows, self._folder(load_id)
            )
            self._schema = rows.schema
            create_marker(self._spark, f"{self._path}/_complete/{load_id}")

    def read(
        self, load_ids: Sequence[int] | None = None, near: KeyBuckets | None = None
    ) -> DataFrame:
        """Read the given loads, or all committed loads by default.

        Args:
            near: Prune partitions that cannot contain any of these keys.
        """
        paths = [
            self._folder(load_id)
            for load_id in (self.loads() if load_ids is None else load_ids)
        ]
        if not paths:
            raise FileNotFoundError(f"No load of {self._path} is complete yet.")
        if self._key:
            paths = [
                partition_dir for path in paths for partition_dir in self._parts(path)
            ]
        self._schema = self._schema or self._spark.read.parquet(paths[-1]).schema
        selected_paths = [
            path for path in paths if near is None or near.may_lie_in(path)
        ]
        return self._spark.read.schema(self._schema).parquet(*selected_paths)

    def read_latest(self) -> DataFrame:
        """Read the latest committed load, for tables where each load is a full snapshot."""
        return self.read(self.loads()[-1:])

    def _folder(self, load_id: int) -> str:
        return f"{self._path}/load-{load_id:08d}"

    def _parts(self, load_dir: str) -> list[str]:
        names = list_names(self._spark, load_dir)
        return [
            f"{load_dir}/{name}" for name in names if name.startswith(_BUCKET_RANGE)
        ]

    def _write_divided(self, rows: DataFrame, load_dir: str) -> None:
        max_partitions = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), _NUM_BUCKETS
        )
        num_partitions = min(
            largest_source_bytes(rows) // bytes_per_task(self._spark) + 1,
            max_partitions,
        )
        range_width = -(-_NUM_BUCKETS // num_partitions)
        range_start = _hash_bucket(self._key) - _hash_bucket(self._key) % range_width
        partitioned = rows.withColumn(
            _BUCKET_RANGE, F.concat_ws("-", range_start, range_start + range_width)
        )
        sort_columns = [_BUCKET_RANGE, self._key]
        if num_partitions > 1 and self._keys_repeat:
            # Assign IDs to the sorted rows, or Spark optimizes away the sort before the shuffle.
            row_id = F.monotonically_increasing_id()
            partitioned = partitioned.sortWithinPartitions(self._key).withColumn(
                _POSITION_IN_LOAD, row_id
            )
            sort_columns.append(_POSITION_IN_LOAD)
        if num_partitions > 1 and _is_adaptive(rows.sparkSession):
            # Rebalancing writes one file per small partition and splits skewed ones across tasks.
            partitioned = partitioned.hint("rebalance", _BUCKET_RANGE)
        elif num_partitions > 1:
            # Without AQE the hint is ignored, and every task would write a file to every partition.
            partitioned = partitioned.repartitionById(
                num_partitions, (range_start / range_width).cast("int")
            )
        # Clustering rows by key greatly improves compression in the files and in later shuffles.
        partitioned = partitioned.sortWithinPartitions(sort_columns).drop(
            _POSITION_IN_LOAD
        )
        write_table(partitioned, load_dir, _BUCKET_RANGE, dense=True)
        if not self._parts(load_dir):
            # An empty load still needs one file to preserve its schema.
            write_table(rows.limit(0), f"{load_dir}/{_BUCKET_RANGE}=0-{_NUM_BUCKETS}")


class KeyedTable:
    """A merge-on-read table where each load replaces all rows for its keys. Null is a valid key.

    A load writes only the replacement rows and reads only the partitions containing their keys.
    Readers apply the changes on top of the latest snapshot. Every ``compact_every`` loads, changes
    are compacted into one change set, or into a new snapshot once they reach half the snapshot's
    size. Superseded directories are no longer read; cleanup is left to storage retention policies.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_every: int = 48
    ) -> None:
        self._key = key
        self._compact_every = compact_every
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", key)
        self._merged = AppendOnlyTable(spark, f"{path}/merged", key)
        self._changes = AppendOnlyTable(spark, f"{path}/changes", key)

    def has(self, load_id: int) -> bool:
        """Return whether a load has been applied."""
        return self._changes.has(load_id) or self._snapshots.has(load_id)

    def is_due(self, load_id: int) -> bool:
        """Return whether a load is pending. Raise ValueError if it would apply out of order."""
        if self.has(load_id):
            return False
        latest_id = max(
            [*self._snapshots.loads(), *self._changes.loads()], default=load_id
        )
        if load_id < latest_id:
            raise ValueError(
                f"Load {load_id} cannot be applied after load {latest_id}."
            )
        return True

    @work_scope()
    def replace(
        self, load_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Overwrite the keys in ``rows`` and delete existing rows for the keys in ``cleared``."""
        if not self.is_due(load_id):
            return
        rows = rows.withColumn(_CLEARS_KEY, F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(self._key, F.lit(True).alias(_CLEARS_KEY))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        target = self._changes if self._snapshots.loads() else self._snapshots
        target.append(load_id, rows.withColumn(LAST_LOAD, F.lit(load_id)))
        if len(self._current_loads()[-1]) >= self._compact_every:
            self._compact(load_id)

    @work_scope()
    def merge(
        self,
        load_id: int,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates``, recomputing only the affected keys.

        Args:
            combine: Computes the replacement rows from the union of existing and incoming rows
                for the affected keys. Its input has the same columns as ``updates``.
        """
        if not self.is_due(load_id):
            return
        rows = updates
        if self._snapshots.loads():
            updates = materialize_if_needed(updates)
            rows = materialize_if_needed(
                updates.union(self.read(only=updates).select(updates.columns))
            )
        self.replace(load_id, combine(rows))

    def read(
        self,
        only: DataFrame | None = None,
        with_load: bool = False,
        after: int | None = None,
    ) -> DataFrame:
        """Read the current state of the table.

        Args:
            only: Restrict the result to the keys in this DataFrame. Defaults to all keys.
            with_load: Include ``last_load``, the ID of the load that last wrote the row's key.
            after: Read the table as of this load ID, inclusive.
        """
        requested_keys = None if only is None else only.select(self._key).distinct()
        rows, *changes = self._layers(
            None if only is None else KeyBuckets(only, self._key), after
        )
        if changes:
            all_changes = reduce(DataFrame.unionByName, changes)
            rows = self._newest(
                rows.unionByName(all_changes), all_changes, requested_keys
            )
        elif requested_keys is not None:
            rows = lookup_join(
                rows, requested_keys, self._key, "left_semi", null_safe=True
            )
        rows = rows.where(~F.col(_CLEARS_KEY)).drop(_CLEARS_KEY)
        return rows if with_load else rows.drop(LAST_LOAD)

    def _compact(self, load_id: int) -> None:
        snapshot, *changes = self._layers()
        if 2 * sum(map(largest_source_bytes, changes)) < largest_source_bytes(snapshot):
            all_changes = reduce(DataFrame.unionByName, changes)
            self._merged.append(load_id, self._newest(all_changes, all_changes))
        else:
            new_snapshot = self.read(with_load=True).withColumn(
                _CLEARS_KEY, F.lit(False)
            )
            self._snapshots.append(load_id, new_snapshot)

    def _newest(
        self,
        rows: DataFrame,
        changes: DataFrame,
        requested_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows from its latest load. The same join filters to requested keys."""
        latest_loads = changes.groupBy(self._key).agg(F.max(LAST_LOAD).alias("_newest"))
        how = "left"
        if requested_keys is not None:
            latest_loads = null_safe_join(
                requested_keys, latest_loads, [self._key], "left"
            )
            how = "inner"
        rows = lookup_join(rows, latest_loads, self._key, how, null_safe=True)
        return rows.where(F.coalesce("_newest", LAST_LOAD) == F.col(LAST_LOAD)).drop(
            "_newest"
        )

    def _layers(
        self, near: KeyBuckets | None = None, after: int | None = None
    ) -> list[DataFrame]:
        """Return the snapshot followed by any subsequent change sets."""
        tables = self._snapshots, self._merged, self._changes
        table_loads = zip(tables, self._current_loads(after))
        return [
            table.read(load_ids, near)
            for table, load_ids in table_loads
            if load_ids or table is self._snapshots
        ]

    def _current_loads(
        self, after: int | None = None
    ) -> tuple[list[int], list[int], list[int]]:
        """Return load IDs for the latest snapshot, latest compaction since, and later changes."""

        def get_loads_since(table: AppendOnlyTable, base_ids: list[int]) -> list[int]:
            load_ids = (
                load_id
                for load_id in table.loads()
                if after is None or load_id <= after
            )
            return [
                load_id
                for load_id in load_ids
                if not base_ids or load_id > base_ids[-1]
            ]

        snapshot_ids = get_loads_since(self._snapshots, [])[-1:]
        merged_ids = get_loads_since(self._merged, snapshot_ids)[-1:]
        return (
            snapshot_ids,
            merged_ids,
            get_loads_since(self._changes, snapshot_ids + merged_ids),
        )
