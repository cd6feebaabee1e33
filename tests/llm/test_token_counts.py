"""Check that ledger totals match a full recount after each batch, even if replayed or interrupted."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from claimloom.llm.token_counts import TokenLedger, count_documents
from claimloom.sources.loads import AppendOnlyTable
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import assert_same_rows

FIRST_BATCH = [
    (1, "One two three", "en", "web"),
    (2, "Vier", "de", "web"),
    (3, "Five six", "en", "news"),
]


@pytest.fixture
def recount(tokenizer, library_ids):
    def compute_totals(rows, version=tokenizer.version):
        totals = defaultdict(int)
        for _, text, lang, source in ((*row, None, None)[:4] for row in rows):
            totals[source, lang] += np.array(
                [1, len(library_ids(text)), len((text or "").encode())]
            )
        return [
            (*group_key, version, *metrics.tolist())
            for group_key, metrics in totals.items()
        ]

    return compute_totals


@pytest.fixture
def counts(spark, tokenizer):
    return lambda rows, version=tokenizer.version: count_documents(
        make_documents(spark, rows), replace(tokenizer, version=version)
    )


def test_totals_match_recount_after_upserts_and_deletes(
    spark, counts, recount, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    edge_cases = edge_case_rows()
    assert ledger.totals().collect() == []
    assert ledger.commit(1, counts(FIRST_BATCH + edge_cases))

    upserts = [
        (1, "Moved and much longer than before", "fr", "books"),
        (4, "New"),
        (910, "Once"),
    ]
    assert ledger.commit(
        3, counts(upserts), make_documents(spark, [(2,), (2,), (4,), (77,), (None,)])
    )
    current_rows = [
        FIRST_BATCH[2],
        *upserts,
        *(row for row in edge_cases if row[0] not in (910, None)),
    ]
    assert not ledger.commit(1, counts(FIRST_BATCH)) and not ledger.commit(
        3, counts(FIRST_BATCH)
    )
    with pytest.raises(ValueError, match="after batch 3"):
        ledger.commit(2, counts(FIRST_BATCH))
    assert_same_rows(TokenLedger(spark, str(tmp_path)).totals(), recount(current_rows))
    assert_same_rows(ledger.totals(batch=2), recount(FIRST_BATCH + edge_cases))


def test_bulk_updates_and_deletes_do_not_require_broadcast(
    cramped_spark, tokenizer, recount, tmp_path
):
    initial, updated = (
        [(n, text, "en", "web") for n in range(300)] for text in ("Old", "New text")
    )
    ledger = TokenLedger(cramped_spark, str(tmp_path))
    ledger.commit(1, count_documents(make_documents(cramped_spark, initial), tokenizer))
    deleted_df = cramped_spark.range(200, 300).selectExpr("int(id) AS doc_id")
    ledger.commit(
        2,
        count_documents(make_documents(cramped_spark, updated[:150]), tokenizer),
        deleted_df,
    )
    assert_same_rows(ledger.totals(), recount(updated[:150] + initial[150:200]))


def test_counts_are_per_tokenizer_version_and_deletes_apply_to_all(
    spark, counts, recount, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(1, counts(FIRST_BATCH, "old"))
    ledger.commit(2, counts(FIRST_BATCH[:2], "new"))
    ledger.commit(3, deleted=make_documents(spark, FIRST_BATCH[:1]))
    assert_same_rows(
        ledger.totals(),
        recount(FIRST_BATCH[1:], "old") + recount(FIRST_BATCH[1:2], "new"),
    )


def test_batch_interrupted_after_commit_is_counted_exactly_once(
    spark, counts, recount, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    original_append = AppendOnlyTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "append", append_then_fail)
        ledger.commit(1, counts(FIRST_BATCH))
    assert_same_rows(ledger.totals(), recount(FIRST_BATCH))
    ledger.commit(2, counts([]), deleted=make_documents(spark, FIRST_BATCH[:1]))
    assert_same_rows(ledger.totals(), recount(FIRST_BATCH[1:]))
