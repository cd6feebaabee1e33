"""Incrementally maintained claim master table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.columns import all_not_null
from claimloom.incremental.claims import ClaimsTable
from claimloom.operators.joins import filter_by_keys
from claimloom.plans.master import claim_master, claim_master_for
from claimloom.sources.feeds import LOG, PAYOUTS, Feeds
from claimloom.sources.loads import KeyedTable, KeyBuckets, AppendOnlyTable
from claimloom.sources.storage import (
    create_marker,
    list_names,
    materialize,
    run_concurrently,
    work_scope,
)

FIRST_LOAD = 1


class MasterTable:
    """A persisted claim master that matches a full rebuild after every load.

    Claims, log rows and payouts are bucketed by key, so a load reads and recomputes little more
    than the affected claims. Load numbers must increase, and a rejected load writes nothing. An
    interrupted load must be retried before any other is applied. Replaying a completed load is a
    no-op.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._begun = spark, f"{path}/_begun"
        self._claims = ClaimsTable(spark, f"{path}/claims")
        # Index of every (reference, claim ID) pair ever seen, used to look up a payout's claims.
        self._holders = AppendOnlyTable(spark, f"{path}/holders", "claim_reference")
        self._log = AppendOnlyTable(spark, f"{path}/log", "claim_id", keys_repeat=True)
        self._payouts = AppendOnlyTable(
            spark, f"{path}/payouts", "claim_reference", keys_repeat=True
        )
        self._master = KeyedTable(spark, f"{path}/master", "claim_id")

    @work_scope()
    def start(self, feeds: Feeds) -> None:
        """Apply the initial load: all claims, plus the log rows and payouts received so far."""
        if not self._begin(FIRST_LOAD, "start"):
            return
        writes = self._history_writes(FIRST_LOAD, feeds.log, feeds.payouts)
        writes["claims"] = partial(self._claims.start_unchanged, feeds.claims)
        writes["holders"] = partial(self._note_holders, FIRST_LOAD, feeds.claims)
        run_concurrently(self._spark, writes)
        # The stored history is sorted by key, so it shuffles far fewer bytes than the raw feeds.
        stored_feeds = Feeds(feeds.claims, self._log.read(), self._payouts.read())
        self._master.replace(FIRST_LOAD, claim_master(stored_feeds))

    @work_scope()
    def add_activity(self, load_id: int, log: DataFrame, payouts: DataFrame) -> None:
        """Append log rows and payouts. A payout updates every claim that shares its reference."""
        if not self._begin(load_id, "activity"):
            return
        run_concurrently(self._spark, self._history_writes(load_id, log, payouts))
        payouts = self._payouts.read([load_id])
        reference_index = self._holders.read(
            near=KeyBuckets(payouts, "claim_reference")
        )
        paid_claims = filter_by_keys(reference_index, payouts, "claim_reference")
        new_log = self._log.read([load_id]).where(all_not_null("claim_id"))
        affected_ids = new_log.select("claim_id").union(paid_claims.select("claim_id"))
        self._master.replace(load_id, self._rebuilt(affected_ids))

    @work_scope()
    def amend(self, load_id: int, amendments: DataFrame) -> None:
        """Insert, update and delete claims."""
        if not self._begin(load_id, "amendments"):
            return
        self._claims.amend(load_id, amendments)
        self._note_holders(load_id, amendments.where(all_not_null("claim_id")))
        affected_ids = (
            amendments.where(all_not_null("claim_id")).select("claim_id").distinct()
        )
        self._master.replace(load_id, self._rebuilt(affected_ids), cleared=affected_ids)

    def read(self) -> DataFrame:
        """Return the current claim master."""
        return self._master.read()

    def _begin(self, load_id: int, load_type: str) -> bool:
        """Mark a load as started unless it is complete. Raise ValueError if another is pending."""
        if not self._master.is_due(load_id):
            return False
        marker = f"{load_id:08d}-{load_type}"
        last_marker = max(
            list_names(self._spark, self._begun), default=f"{FIRST_LOAD:08d}-start"
        )
        last_id, last_type = last_marker.split("-")
        if marker != last_marker and not self._master.has(int(last_id)):
            raise ValueError(
                f"Load {int(last_id)} ({last_type}) must be finished first."
            )
        create_marker(self._spark, f"{self._begun}/{marker}")
        return True

    def _history_writes(
        self, load_id: int, log: DataFrame, payouts: DataFrame
    ) -> dict[str, partial]:
        return {
            "log": partial(self._log.append, load_id, log.select(LOG.columns)),
            "payouts": partial(
                self._payouts.append, load_id, payouts.select(PAYOUTS.columns)
            ),
        }

    def _note_holders(self, load_id: int, claims: DataFrame) -> None:
        index_rows = claims.where(all_not_null("claim_reference")).select(
            "claim_reference", "claim_id"
        )
        self._holders.append(load_id, index_rows)

    def _rebuilt(self, affected_ids: DataFrame) -> DataFrame:
        """Recompute the affected master rows. Null claim IDs share a key and rebuild together."""
        claims = materialize(self._claims.read(only=affected_ids))
        log = self._log.read(near=KeyBuckets(claims, "claim_id"))
        payouts = self._payouts.read(near=KeyBuckets(claims, "claim_reference"))
        return claim_master_for(claims, log, payouts)
