"""Check that sequence packing follows the sum-of-squares heuristic and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimloom.llm import packing, queries
from claimloom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_dicts,
    collect_tuples,
)


def _make_document(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length))


def _sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(12)

    def compute_placement_cost(level, length):
        levels = packer.levels.copy()
        levels[[level, level + length]] += [-1, 1]
        return (levels[1:-1] ** 2).sum()

    for doc_id in range(500):
        length = rng.choice([2, 3, 5, 7, 7, 8, 12])
        candidate_levels = [n for n in range(13 - length) if n == 0 or packer.levels[n]]
        min_cost = min(
            compute_placement_cost(level, length) for level in candidate_levels
        )
        list(packer.add(_make_document(doc_id, length)))
        assert (packer.levels**2).sum() == min_cost


@pytest.mark.parametrize(("max_padding", "windows"), [(1.0, 100), (0.0, 60)])
def test_documents_over_half_capacity_are_split_only_to_reduce_padding(
    max_padding, windows
):
    packer = SumOfSquaresPacker(10)
    assert not [
        window for n in range(100) for window in packer.add(_make_document(n, 6))
    ]
    closed_windows = list(packer.close(max_padding))
    assert len(closed_windows) == windows
    tokens = [
        (piece.doc_id, n)
        for window in closed_windows
        for piece in window
        for n in piece.ids
    ]
    assert sorted(tokens) == [(doc_id, n) for doc_id in range(100) for n in range(6)]


def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 500)
    monkeypatch.setattr(packing, "_OPEN_TOKENS", 200)
    rows = edge_case_rows() + [(n, generate_prose(n, n)) for n in range(40)]
    pieces = collect_dicts(
        pack_documents(make_documents(spark, rows), tokenizer, capacity=64, end_id=7)
    )
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(piece["ids"], piece["start"])
    )
    tokenized = [(doc_id, [*library_ids(text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *pair) for n, ids in tokenized for pair in enumerate(ids)
    )
    assert max(_sequence_lengths(pieces)) == 64


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    rows = [(n % 7, generate_prose(n, n)) for n in range(30)]
    input_dfs = (
        make_documents(spark, ordering).coalesce(1) for ordering in (rows, rows[::-1])
    )
    assert_same_rows(
        *(pack_documents(docs, tokenizer, capacity=50) for docs in input_dfs)
    )


def test_sequence_ids_do_not_collide_when_partitions_are_coalesced(spark, tokenizer):
    docs = make_documents(spark, [(n, generate_prose(n)) for n in range(30)])
    packed_df = pack_documents(docs.repartition(3), tokenizer)
    assert_same_rows(packed_df.coalesce(1), packed_df)


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), tokenizer)
        ).collect()
        == []
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(1, 2, 1, [7]), (1, 0, 2, [5, 6]), (2, 0, 4, [1, 2, 3, 4])]
    df = make_df(
        spark, "sequence_id long, offset long, length long, ids array<int>", pieces
    )
    expected = [(1, 3, [0, 2], [5, 6, 7, 9, 9, 9]), (2, 4, [0], [1, 2, 3, 4])]
    assert_same_rows(assemble_sequences(df, capacity=6, pad_id=9), expected)


def test_packs_sample_corpus_densely_without_shuffle(spark, sample_dir, library_ids):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces_by_doc = defaultdict(list)
    pieces = sorted(collect_dicts(packed_df), key=lambda piece: piece["start"])
    for piece in pieces:
        pieces_by_doc[piece["doc_id"]].append(piece)
    for doc_id, text, *_ in collect_tuples(
        queries.read_table(spark, sample_dir, "documents")
    ):
        ids = np.array([*library_ids(text), 0], "<u4")
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert piece["start"] == start
            assert piece["ids_crc32"] == zlib.crc32(ids[start:][: piece["length"]])
            start += piece["length"]
        assert start == len(ids)
    lengths = _sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) >= 0.99 * 1024
    assert "Exchange" not in physical_plan(packed_df)
