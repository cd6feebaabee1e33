"""Readers for tables stored in a data directory as ``<name>.parquet`` files or directories.

Schemas are declared explicitly, so opening a table does not trigger a schema inference job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.feeds import CLAIMS, LOG, PAYOUTS, Feeds, Field
from claimloom.sources.storage import write_table


@dataclass(frozen=True)
class Table:
    """A Parquet table whose stored column names are the lowercased field headers."""

    name: str
    fields: tuple[Field, ...]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with internal column names."""
        return self._renamed(
            spark.read.schema(self._schema).parquet(self.path(data_dir))
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, picking up files as they arrive in its directory."""
        reader = spark.readStream.schema(self._schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._renamed(reader.parquet(self.path(data_dir)))

    def append(self, df: DataFrame, data_dir: str) -> None:
        """Append ``df``, which must use internal column names, to the table as new files."""
        self._as_stored(df).write.mode("append").parquet(self.path(data_dir))

    def replace(self, df: DataFrame, data_dir: str) -> None:
        """Overwrite the table with ``df``, which must use internal column names."""
        write_table(self._as_stored(df), self.path(data_dir))

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    @property
    def _schema(self) -> str:
        return ", ".join(
            f"{field.header.lower()} {field.sql_type}" for field in self.fields
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(
            [df[field.name].alias(field.header.lower()) for field in self.fields]
        )

    def _renamed(self, df: DataFrame) -> DataFrame:
        return df.toDF(*(field.name for field in self.fields))


def _columns(**sql_types: str) -> tuple[Field, ...]:
    return tuple(Field(name, name, sql_type) for name, sql_type in sql_types.items())


RAW_CLAIMS = Table(CLAIMS.table, CLAIMS.fields)
RAW_LOG = Table(LOG.table, LOG.fields + _columns(received_at="timestamp"))
RAW_PAYOUTS = Table(PAYOUTS.table, PAYOUTS.fields + _columns(received_at="timestamp"))

# Claim change events: a full replacement record, or a claim ID with the change type "delete".
AMENDMENTS = Table(
    "claim_amendments",
    _columns(amendment_id="bigint", changed_at="timestamp", change_type="string")
    + CLAIMS.fields,
)
# Delivered CSV files, one row per physical line.
EXTRACT_LINES = Table(
    "extract_lines",
    _columns(
        line_id="bigint",
        feed="string",
        file_name="string",
        line_no="int",
        line_text="string",
    ),
)
# Claims requested for a spot check, identified by claim ID and claim reference.
SPOTCHECK_REQUESTS = Table(
    "spotcheck_requests", _columns(request_id="bigint") + CLAIMS.fields[:2]
)
# Each claim's intake channel and assignment. A claim may appear again with a higher routing ID.
ROUTING = Table(
    "claim_routing",
    _columns(routing_id="bigint")
    + CLAIMS.fields[:1]
    + _columns(channel="string", team="string", assessor="string"),
)
# Completed fraud reviews. A claim may have multiple reviews with conflicting outcomes.
FRAUD_REVIEWS = Table(
    "fraud_reviews",
    _columns(review_id="bigint")
    + CLAIMS.fields[:1]
    + _columns(reviewed_at="timestamp", outcome="string"),
)
# User activity events, unrelated to claims. Timestamps are interpreted as UTC.
EVENTS = Table(
    "events", _columns(user_id="bigint", ts="timestamp", event_type="string")
)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the three raw tables. Log and payout rows include the arrival time, ``received_at``."""
    return Feeds(
        *(table.read(spark, data_dir) for table in (RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS))
    )


def read_claims_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the claim records and the status log."""
    return RAW_CLAIMS.read(spark, data_dir), RAW_LOG.read(spark, data_dir)


def read_claims_and_payouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the claim records and the payment transactions."""
    return RAW_CLAIMS.read(spark, data_dir), RAW_PAYOUTS.read(spark, data_dir)
