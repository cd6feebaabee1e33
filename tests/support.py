"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame, padding rows shorter than the schema with trailing nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else parse_utc(value.isoformat())
        )
    return value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, in the order Spark returns them."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps."""
    return [dict(zip(df.columns, row)) for row in collect_tuples(df)]


def values(df: DataFrame, column: Column | str) -> list:
    """Collect the values of a single column or expression into a list."""
    return [value for (value,) in collect_tuples(df.select(column))]


def collect_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect rows as dictionaries indexed by the ``key`` column, asserting that it is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fixed_task_counts(plan: str, key: str) -> set[int]:
    """Return the partition counts of the plan's shuffles on ``key`` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#\d+, (\d+)\), REPARTITION_BY_NUM"
    return {int(count) for count in re.findall(shuffle_pattern, plan)}


def share_of_bytes_read(directory: Path, action: Callable[[], object]) -> float:
    """Return the fraction of existing Parquet bytes in a directory that ``action`` asks Spark to read."""
    sizes = {file: file.stat().st_size for file in directory.rglob("*.parquet")}
    read_parquet = DataFrameReader.parquet
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
    ) as spy:
        action()
    read_paths = {Path(path) for call in spy.call_args_list for path in call.args[1:]}
    return sum(sizes[file] for file in sizes if read_paths & set(file.parents)) / sum(
        sizes.values()
    )


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numeric = [
        repr(round(value, 5) + 0.0) for value in row if isinstance(value, (int, float))
    ]
    return non_numeric, numeric


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, _arrow_to_tuples(table)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same rows, column names and column order as a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
