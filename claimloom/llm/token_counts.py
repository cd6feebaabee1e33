"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch converts its inserts, updates and deletes into signed deltas: a document's new counts
minus its previous counts. The batch is committed when those deltas are appended to a journal. They
are then applied to the totals and to the current per-document counts. No text is read twice, and
if a crash occurs after the commit, the next call completes the pending updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import Tokenizer, token_count
from claimloom.llm.frames import materialize_work_table
from claimloom.operators.joins import null_safe_join
from claimloom.sources.loads import KeyedTable, AppendOnlyTable
from claimloom.sources.storage import work_scope

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, "
    "n_docs long, n_tokens long, n_bytes long"
)


def count_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute each row's contribution to the totals.

    Null or empty text counts as a document with zero tokens.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` (any length), ``source`` and ``lang``. Other
            columns are ignored.
    """
    return docs.select(
        F.col("doc_id").cast("long"),
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_docs"),
        token_count("text", tokenizer).alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


class TokenLedger:
    """Persisted totals that match a full recount after every batch. Supports one writer at a time.

    Null is a valid source or language. Rows in a batch that share an id are all counted, and are
    later replaced or deleted together. The same applies to rows with a null id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._no_counts = spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        self._journal = AppendOnlyTable(spark, f"{path}/journal")
        self._totals = AppendOnlyTable(spark, f"{path}/totals")
        self._documents = KeyedTable(spark, f"{path}/documents", "doc_id")

    @work_scope()
    def commit(
        self,
        batch: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return False if its number was already committed, else True.

        Args:
            batch: Batch number, which must be greater than those of all earlier batches.
            counts: Rows from ``count_documents`` to upsert. They replace the counts for the same
                document and tokenizer version, regardless of the previous source and language.
            deleted: ``doc_id`` values to delete across all tokenizer versions before ``counts``
                is applied. Unknown ids are ignored.
        """
        self._catch_up()
        if self._journal.has(batch):
            return False
        if later_batches := [
            batch_id for batch_id in self._journal.loads() if batch_id > batch
        ]:
            raise ValueError(
                f"Batch {batch} cannot be applied after batch {later_batches[-1]}."
            )
        counts = (self._no_counts if counts is None else counts).select(
            self._no_counts.columns
        )
        if self._journal.loads():
            counts = materialize_work_table(counts)
            deleted = (self._no_counts if deleted is None else deleted).select("doc_id")
            counts = counts.union(self._retractions(counts, deleted))
        self._journal.append(batch, _compute_net_totals(counts, "doc_id", *GROUP_KEYS))
        self._catch_up()
        return True

    def totals(self, batch: int | None = None) -> DataFrame:
        """Return the ``MEASURES`` of each non-empty group as of ``batch`` (default: the latest)."""
        batch_ids = [n for n in self._journal.loads() if batch is None or n <= batch]
        snapshot_ids = [n for n in self._totals.loads() if n in batch_ids][-1:]
        totals = (
            self._totals.read(snapshot_ids)
            if snapshot_ids
            else self._no_counts.drop("doc_id")
        )
        if batch_ids[-1:] == snapshot_ids:
            return totals
        return _compute_net_totals(
            totals.union(self._journal.read(batch_ids[-1:]).drop("doc_id")), *GROUP_KEYS
        )

    def _retractions(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return the negated stored counts for the rows that a batch updates or deletes."""
        stored = materialize_work_table(
            self._documents.read(only=counts.select("doc_id").union(deleted))
        )
        upsert_keys = counts.selectExpr(
            "doc_id", "tokenizer", "true AS revised"
        ).distinct()
        stored = null_safe_join(stored, upsert_keys, ["doc_id", "tokenizer"], "left")
        delete_keys = deleted.distinct().withColumn("gone", F.lit(True))
        stored = null_safe_join(stored, delete_keys, ["doc_id"], "left").where(
            "revised OR gone"
        )
        return stored.select(
            "doc_id", *GROUP_KEYS, *(-F.col(name) for name in MEASURES)
        )

    def _catch_up(self) -> None:
        """Apply the latest batch's deltas to any table that does not reflect them yet."""
        batch_ids = self._journal.loads()
        if not batch_ids or self._documents.has(batch_ids[-1]):
            return
        self._totals.append(batch_ids[-1], self.totals())
        deltas = self._journal.read_latest()
        if len(batch_ids) == 1:
            self._documents.replace(batch_ids[-1], deltas)
        else:
            previous_counts = self._documents.read(only=deltas)
            current_counts = _compute_net_totals(
                deltas.unionByName(previous_counts), "doc_id", *GROUP_KEYS
            )
            self._documents.replace(batch_ids[-1], current_counts, cleared=deltas)


def _compute_net_totals(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by key, dropping groups where they all net to zero."""
    sums = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURES))
