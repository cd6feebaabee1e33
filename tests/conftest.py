"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.skew import ROWS_PER_TASK_SETTING
from claimloom.session import build_session
from claimloom.sources import tables
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import SHARED_FOLDER_SETTING
from claimloom.sources.tables import RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS, read_feeds
from tests.awkward_data import generate_edge_case_rows, write_tables

# Test queries are too short to benefit from the JVM's optimising JIT compiler.
_JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "claimloom tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Avoid the per-job overhead of formatting plans and recompiling generated code.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table plans on small data, in a time zone far from UTC.

    A few dozen rows make a key hot, no table counts as small, and auto-broadcast is disabled.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def divided_spark(spark: SparkSession) -> SparkSession:
    """Return a session that partitions a few thousand claims into directories, as if at scale."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "600")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the default plans and once with the hot-key plans."""
    return request.getfixturevalue(request.param)


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with about 2,000 realistic claims."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a directory of about 20,000 realistic claims, to evaluate models and estimates."""
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(), files_per_table=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def make_feeds(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Feeds]:
    """Build Parquet-backed feeds from tuples in schema order, padding short tuples with nulls."""

    def build_feeds(
        claims: Sequence = (), log: Sequence = (), payouts: Sequence = ()
    ) -> Feeds:
        rows = {RAW_CLAIMS: claims, RAW_LOG: log, RAW_PAYOUTS: payouts}
        return read_feeds(spark, write_tables(tmp_path_factory.mktemp("feeds"), rows))

    return build_feeds


@pytest.fixture(scope="session")
def run(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Run a query on tables built from the given rows, forwarding other keyword arguments to it."""
    extra_tables = {
        "amendments": tables.AMENDMENTS,
        "lines": tables.EXTRACT_LINES,
        "requests": tables.SPOTCHECK_REQUESTS,
        "routing": tables.ROUTING,
        "events": tables.EVENTS,
    }

    def run_query(
        query: Callable,
        claims: Sequence = (),
        log: Sequence = (),
        payouts: Sequence = (),
        **kwargs,
    ) -> DataFrame:
        rows = {RAW_CLAIMS: claims, RAW_LOG: log, RAW_PAYOUTS: payouts}
        rows |= {table: kwargs.pop(name, ()) for name, table in extra_tables.items()}
        return query(
            spark, write_tables(tmp_path_factory.mktemp("tables"), rows), **kwargs
        )

    return run_query
