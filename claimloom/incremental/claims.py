"""Change data capture for claims: the current-state table and the version history.

Amendments can be duplicated or arrive out of order, so each claim's amendments are ordered by
``changed_at`` and then ``amendment_id``, never by arrival time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.operators.groups import SkewAwareGroups
from claimloom.operators.measures import Lead, Lag, RunningSum
from claimloom.operators.skew import materialize_if_needed
from claimloom.plans.claims import ATTRIBUTES, deduplicate_claims
from claimloom.sources.loads import KeyedTable, AppendOnlyTable
from claimloom.sources.storage import run_concurrently

SNAPSHOT_LOAD = 0

# A change to any of these attributes creates a new version of the claim.
TRACKED_ATTRIBUTES = (
    "claim_status",
    "insurance_vertical",
    "claim_type_category",
    "loss_date",
    "policy_end_date",
)
# Sort key for a claim's versions. The first three columns are null for snapshot rows.
_VERSION_COLUMNS = ("changed_at", "amendment_id", "change_type", *ATTRIBUTES)


def _as_amendments(claims: DataFrame) -> DataFrame:
    metadata_types = {
        "changed_at": "timestamp",
        "amendment_id": "bigint",
        "change_type": "string",
    }
    amendments = claims.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    return amendments.select("claim_id", *_VERSION_COLUMNS)


def _is_deleted() -> Column:
    return F.col("change_type").eqNullSafe("delete")


def _get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    latest = versions.groupBy("claim_id", *keys).agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("version")
    )
    return latest.select("claim_id", "version.*")


class ClaimsTable:
    """Current-state table of claim records.

    Deletes are stored as tombstone versions, so an older, late-arriving amendment cannot
    restore a deleted claim. Rows with a null claim ID are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = KeyedTable(spark, f"{path}/versions", "claim_id")
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine")

    def start(self, claims: DataFrame) -> None:
        """Write a deduplicated snapshot as load 0, keeping the record that sorts last per claim ID."""
        snapshot = _as_amendments(deduplicate_claims(claims))
        write_snapshot = partial(self._versions.replace, SNAPSHOT_LOAD, snapshot)
        self._with_quarantine(SNAPSHOT_LOAD, _as_amendments(claims), write_snapshot)

    def start_unchanged(self, claims: DataFrame) -> None:
        """Write a snapshot as load 0, preserving rows with duplicate or null claim IDs."""
        self._versions.replace(SNAPSHOT_LOAD, _as_amendments(claims))

    def amend(self, load_id: int, amendments: DataFrame) -> None:
        """Merge amendments. Replays are idempotent, even under a different load ID."""
        if not self._versions.is_due(load_id) and self.quarantine.has(load_id):
            return
        updates = amendments.select("claim_id", *_VERSION_COLUMNS)
        merge = partial(
            self._versions.merge,
            load_id,
            updates.where(all_not_null("claim_id")),
            _get_latest_versions,
        )
        self._with_quarantine(load_id, updates, merge)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return non-deleted claims with their ``last_amendment_id`` (null if never amended).

        Args:
            only: DataFrame of ``claim_id`` values to filter by. Defaults to all claims.
        """
        last_amendment_id = F.col("amendment_id").alias("last_amendment_id")
        current_claims = self._versions.read(only).where(~_is_deleted())
        return current_claims.select("claim_id", *ATTRIBUTES, last_amendment_id)

    def _with_quarantine(
        self, load_id: int, df: DataFrame, write_table: Callable[[], None]
    ) -> None:
        write_quarantine = partial(
            self.quarantine.append, load_id, df.where(F.isnull("claim_id"))
        )
        run_concurrently(
            self._spark, {"table": write_table, "quarantine": write_quarantine}
        )


def claim_attribute_history(claims: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each claim's ``TRACKED_ATTRIBUTES``.

    The snapshot is version 1, with a null ``valid_from``. A delete closes the current version, and
    amendments that change no tracked attribute are ignored. Open versions have a null ``valid_to``.
    """
    versions = _as_amendments(claims).union(
        amendments.select("claim_id", *_VERSION_COLUMNS)
    )
    # The state is null while a claim does not exist: before its first row and after a delete.
    states = _get_latest_versions(
        versions.where(all_not_null("claim_id")), "changed_at"
    ).select(
        "claim_id",
        F.col("changed_at").alias("valid_from"),
        F.when(~_is_deleted(), F.struct(*TRACKED_ATTRIBUTES)).alias("state"),
    )
    claim_exists = all_not_null("state")
    return (
        SkewAwareGroups.of(materialize_if_needed(states), "claim_id", ["valid_from"])
        .with_measures(earlier_state=Lag("state"))
        .where(~F.col("state").eqNullSafe(F.col("earlier_state")))
        .with_measures(
            version_no=RunningSum(claim_exists.cast("int")), valid_to=Lead("valid_from")
        )
        .rows()
        .where(claim_exists)
        .select(
            "claim_id",
            F.col("version_no").cast("int"),
            "state.*",
            "valid_from",
            "valid_to",
        )
    )
