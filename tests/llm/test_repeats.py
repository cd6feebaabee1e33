"""Check suffix sorting and substring deduplication against naive reference implementations."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimloom.llm import anchors, collection_bwt, queries
from claimloom.llm.columns import to_utf8_bytes
from claimloom.llm.ragged import flatten
from claimloom.llm.repeats import remove_repeats, without_repeats
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import assert_same_rows, collect_tuples


def _reference_dedup(texts, window_size):
    """Deduplicate byte windows in input order, yielding each text's removed spans and kept bytes."""
    seen = set()
    for text in texts:
        text = (text or "").encode()
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(text[start : start + window_size])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def _assert_matches_reference_dedup(docs, window_size, **options):
    sorted_df = docs.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64(to_utf8_bytes("text"))
    )
    rows = collect_tuples(sorted_df, "doc_id", "text")
    distinct = list(dict.fromkeys(rows))
    expected = dict(
        zip(distinct, _reference_dedup([text for _, text in distinct], window_size))
    )
    actual_df = remove_repeats(docs, window_size, **options).select(
        "doc_id", "spans", "kept"
    )
    assert_same_rows(actual_df, [(row[0], *expected[row]) for row in rows])


def _random_byte_strings(seed, max_length):
    rng = random.Random(seed)
    alphabet = b"ab\x00\xff"[: rng.randint(1, 4)]
    return [
        bytes(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(8)
    ]


@pytest.mark.parametrize("seed", range(12))
def test_bwt_index_matches_naive_suffix_sort(seed, tmp_path, monkeypatch):
    monkeypatch.setattr(collection_bwt, "_BLOCK_SUFFIXES", 7 if seed else 500)
    strings = _random_byte_strings(seed, 14) if seed else [b"a" * 300, b"a" * 280]
    data, offsets = flatten(pa.array(strings))
    index = collection_bwt.build_index(data, offsets, str(tmp_path))

    suffixes = sorted(text[n:] for text in strings for n in range(len(text) + 1))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert index.common.tolist() == [0, *lcp_lengths]
    suffix_starts = [(text, n) for text in strings for n in range(len(text))]
    for position, (text, n) in zip(
        index.positions(np.diff(offsets)), suffix_starts, strict=True
    ):
        assert suffixes[position] == text[n:]
        assert n == 0 or index.symbols[position] == text[n - 1]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("seed", range(12))
def test_excerpts_cover_each_window_once_and_identical_windows_share_anchor(
    seed, monkeypatch
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 30)
    data, offsets = flatten(pa.array(_random_byte_strings(seed, 80)))
    anchor_by_window, covered_starts = {}, []
    for start, count, anchor, recurring in zip(
        *anchors.extract_excerpts(data, offsets, 10, 3)
    ):
        windows = {bytes(data[n : n + 10]) for n in range(start, start + count)}
        assert recurring or len(windows) == count
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered_starts += range(start, start + count)
    assert covered_starts == [
        n for a, b in zip(offsets, offsets[1:]) for n in range(a, b - 9)
    ]


def test_deduplicates_edge_case_rows_shared_passages_and_periodic_text(spark):
    at_threshold = "".join(f"{n:03}," for n in range(25))
    below_threshold = "".join(f"{n:02};" for n in range(33))
    passages = [at_threshold, at_threshold, below_threshold, below_threshold]
    rows = [
        (n, f"{generate_prose(10 + n)}<{n}{passage}{n}")
        for n, passage in enumerate(passages)
    ]
    rows += [
        (5, "a" * 5000),
        (6, "abc " * 300),
        (7, at_threshold[:50]),
        (8, at_threshold[50:]),
        (-1, generate_prose(3)),
    ]
    _assert_matches_reference_dedup(make_documents(spark, rows + edge_case_rows()), 100)


def test_reprocessing_skewed_anchors_matches_reference(spark):
    rng = random.Random(3)
    noise = ("".join(rng.choices("abc", k=12)) for _ in range(200))
    rows = [(n, f"{next(noise)} common {next(noise)}") for n in range(100)]
    _assert_matches_reference_dedup(
        make_documents(spark, rows), 12, anchor=3, collection_size=10
    )


def test_dedup_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_prose(5)
    rows = [
        (1, f"{passage}é first"),
        (2, f"{passage}è second"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = make_documents(spark, rows)
    deduped_df = without_repeats(docs)
    assert deduped_df.columns == docs.columns
    expected = [(*row, "own") for row in [rows[0], (2, " second"), *rows[3:]]]
    assert_same_rows(deduped_df.select("doc_id", "text", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_sample_corpus_dedup_matches_reference(spark, sample_dir):
    rows = sorted(
        collect_tuples(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = []
    for (doc_id, text), (spans, deduped) in zip(
        rows, _reference_dedup(dict(rows).values(), 100)
    ):
        size = len(text.encode())
        expected.append(
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        )
    assert_same_rows(queries.removed_repeats(spark, sample_dir), expected)
