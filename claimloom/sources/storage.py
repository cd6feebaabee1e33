"""Utilities for Parquet tables and work directories on any Hadoop-compatible file system."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Rows with the same key compress so well that file size is a poor estimate of read cost.
_ROWS_PER_FILE = 1_000_000
_MAX_FOOTER_READS = 64

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across processes and libraries."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}.")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def largest_source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the DataFrame's largest source table, from plan statistics."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def largest_source_rows(rows: DataFrame) -> float:
    """Return the row count of the DataFrame's largest Parquet source without running a Spark job.

    Return infinity if any Parquet source has more than ``_MAX_FOOTER_READS`` files.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_rows = 0
    for source in map(sources.apply, range(sources.size())):
        if (
            source.nodeName() == "LogicalRelation"
            and source.relation().toString() == "parquet"
        ):
            files, size = source.relation().inputFiles(), source.stats().sizeInBytes()
            if len(files) > _MAX_FOOTER_READS:
                return math.inf
            max_rows = max(
                max_rows,
                sum(
                    _read_footer_row_count(rows.sparkSession, file, size)
                    for file in files
                ),
            )
    return max_rows


@lru_cache(maxsize=4096)
def _read_footer_row_count(spark: SparkSession, uri: str, table_bytes: int) -> int:
    """Read a Parquet footer's row count. ``table_bytes`` keys the cache to detect rewrites."""
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRecordCount()


@lru_cache(maxsize=1)
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="claimloom-")


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _local_folder()


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary work directory under the cluster's shared directory.

    It is deleted when the enclosing ``work_scope`` exits, or on application exit if there is none.
    """
    work_dir = f"{_shared_folder(spark)}/claimloom-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, work_dir)
    file_system.mkdirs(hadoop_path)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return work_dir


@contextmanager
def work_scope() -> Iterator[None]:
    """Delete work directories created in a ``with`` block or decorated function when it exits.

    Use this for steps that persist their output elsewhere, so that long-running jobs do not
    accumulate temporary tables.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def write_table(
    rows: DataFrame, path: str, *folder_columns: str, dense: bool = False
) -> None:
    """Write a DataFrame as a Parquet table, overwriting all existing data.

    Args:
        dense: Use Zstandard, which unlike Spark's default codec also compresses long random keys.
    """
    options = {"maxRecordsPerFile": _ROWS_PER_FILE, "partitionOverwriteMode": "static"}
    if dense:
        options["compression"] = "zstd"
    rows.write.options(**options).parquet(
        path, "overwrite", list(folder_columns) or None
    )


def store(rows: DataFrame, path: str, dense: bool = False) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    write_table(rows, path, dense=dense)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to a temporary table to truncate lineage and survive executor loss."""
    return store(rows, f"{create_work_folder(rows.sparkSession)}/rows", dense)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
