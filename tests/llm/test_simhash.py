"""Check SimHash fingerprints against a reference, and the trie join against an all-pairs search."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from claimloom.llm import hamming_trie, queries, simhash
from claimloom.llm.frames import with_component_ids, materialize_work_table
from tests.llm.corpus import (
    make_documents,
    min_reachable_ids,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def _reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _hamming_distances(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def _expected_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [_reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_reachable_ids(ids, _hamming_distances(fingerprints) <= 2),
        )
    )


def _make_clustered_fingerprints(seed, bits):
    """Generate sorted, distinct fingerprints by flipping up to four ``bits`` of a cluster centre."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(400)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_search_finds_each_pair_within_max_distance_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_FRONTIER", 200)
    fingerprints = _make_clustered_fingerprints(budget, range(64))
    expected = fingerprints[
        np.argwhere(np.triu(_hamming_distances(fingerprints) <= budget, 1))
    ]
    even, odd = fingerprints[::2], fingerprints[1::2]
    join_inputs = [(even, even), (even, odd), (odd, odd)]
    actual = np.hstack(
        [
            pairs
            for sides in join_inputs
            for pairs in hamming_trie.find_hamming_pairs(*sides, budget)
        ]
    )
    assert sorted(np.sort(actual, axis=0).T.tolist()) == expected.tolist()


def test_splitting_oversized_trie_nodes_preserves_connected_components(spark):
    fingerprints = _make_clustered_fingerprints(1, range(52, 64))
    signed = fingerprints.view(np.int64).tolist()
    df = materialize_work_table(
        make_df(spark, "fingerprint long", [(value,) for value in signed])
    )
    edges_df = hamming_trie.find_hamming_edges(df, max_distance=2, node_size=20)
    actual_df = with_component_ids(df, "fingerprint", edges_df, "fingerprint")
    assert_same_rows(
        actual_df,
        zip(signed, min_reachable_ids(signed, _hamming_distances(fingerprints) <= 2)),
    )


def test_groups_edge_case_rows_and_near_duplicates_and_keeps_one_per_group(spark):
    rows = [
        *edge_case_rows(),
        (5, generate_prose(1, 6000) + " more"),
        (6, "TWO\twords"),
        (None, generate_prose(4)),
    ]
    docs = make_documents(spark, rows)
    expected = _expected_groups(rows)
    actual = collect_tuples(simhash.near_duplicate_groups(docs))
    assert Counter(
        (n, fingerprint % 2**64, group_id) for n, fingerprint, group_id in actual
    ) == Counter(expected)
    assert {(n, group_id) for n, _, group_id in expected} >= {
        (906, 5),
        (904, 6),
        (902, 900),
        (None, 900),
    }

    deduped_df = simhash.without_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    canonical_rows = {
        row for row, (n, _, group_id) in zip(rows, expected) if n == group_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), canonical_rows)


def test_empty_input_returns_no_rows(spark):
    assert simhash.without_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_all_pairs_reference(spark, sample_dir):
    rows = collect_tuples(queries.read_table(spark, sample_dir, "documents"))
    expected = [
        (n, f"{fingerprint:016x}", group_id)
        for n, fingerprint, group_id in _expected_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
