"""Schemas for the three feeds: claims, the status log and payment transactions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimloom.sources.storage import materialize, run_concurrently


class Field(NamedTuple):
    """A feed column definition: source file header, internal column name and SQL type."""

    header: str
    name: str
    sql_type: str = "string"


@dataclass(frozen=True)
class Feed:
    """A feed definition: its name in deliveries, raw table name and fields in file order."""

    name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The internal column names."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """The column names used in source files."""
        return [field.header for field in self.fields]

    def to_raw(self, df: DataFrame) -> DataFrame:
        """Select the feed's columns and rename them to their source headers."""
        return df.select(self.columns).toDF(*self.headers)


CLAIMS = Feed(
    "claims",
    "raw_claims",
    (
        Field("ClaimId", "claim_id"),
        Field("ClaimReference", "claim_reference"),
        Field("QuoteId", "quote_id"),
        Field("InsuranceVertical", "insurance_vertical"),
        Field("ClaimStatus", "claim_status"),
        Field("ClaimTypeCategory", "claim_type_category"),
        Field("ReportedDate", "reported_date", "date"),
        Field("LossDate", "loss_date", "date"),
        Field("PolicyStartDate", "policy_start_date", "date"),
        Field("PolicyEndDate", "policy_end_date", "date"),
    ),
)

LOG = Feed(
    "claim_logs",
    "raw_claim_logs",
    (
        Field("ClaimId", "claim_id"),
        Field("ClaimReference", "claim_reference"),
        Field("TransitionDate", "transition_ts", "timestamp"),
        Field("TransitionType", "TransitionType"),
        Field("CurrentStatusCategory", "status_category"),
        Field("CurrentStatusLabel", "status_label"),
    ),
)

PAYOUTS = Feed(
    "claim_payouts",
    "raw_claim_payouts",
    (
        Field("ClaimReference", "claim_reference"),
        Field("QuoteId", "quote_id"),
        Field("TransactionDate", "transaction_ts", "timestamp"),
        Field("PaymentReference", "payment_reference"),
        Field("PayoutStatus", "payout_status"),
        Field("PayoutAmount", "payout_amount_usd", "double"),
    ),
)

ALL_FEEDS = (CLAIMS, LOG, PAYOUTS)


class Feeds(NamedTuple):
    """DataFrames for the three feeds, with internal column names, in ``ALL_FEEDS`` order."""

    claims: DataFrame
    log: DataFrame
    payouts: DataFrame

    def stored(self) -> Feeds:
        """Materialize the feeds concurrently to temporary tables."""
        writes = {name: partial(materialize, df) for name, df in self._asdict().items()}
        return Feeds(**run_concurrently(self.claims.sparkSession, writes))

    def raw_relations(self) -> dict[str, DataFrame]:
        """Return the feeds with their source column names, keyed by raw table name."""
        return {feed.table: feed.to_raw(df) for feed, df in zip(ALL_FEEDS, self)}
