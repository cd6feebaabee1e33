"""Test the BPE automaton against a naive implementation and the tokenizers library."""

import base64
import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.llm import bpe, queries
from claimloom.llm.merge_automaton import compile_merges
from claimloom.llm.ragged import as_lists, flatten
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_tuples,
    values,
)

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "re",
    "S",
]
FRAGMENTS += ["1", "½", "é", "漢", "😀", "!", "==", "aa", "<|endoftext|>", "<|endof"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
# Pre-tokenization regex that byte-level vocabularies are trained with.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _reference_bpe_merge(word, merges):
    ids = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(ids):
            if ids[pos : pos + 2] == [left, right]:
                ids[pos : pos + 2] = [merged]
            pos += 1
    return ids


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = list(BYTES)
    candidate_ids = list(b"ab")
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            candidate_ids, weights=[2 ** -len(vocab[n]) for n in candidate_ids], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    words = [
        bytes(word) for size in range(1, 9) for word in product(b"ab", repeat=size)
    ]
    words.append(bytes(rng.choices(b"ab", k=500)))
    encoded = compile_merges(vocab, merges).encode(*flatten(pa.array(words)))
    assert as_lists(*encoded).tolist() == [
        _reference_bpe_merge(word, merges) for word in words
    ]


def test_rejects_out_of_order_merges_and_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="Merge 1"):
        compile_merges([*BYTES, b"aa", b"aaa"], [(256, 97, 257), (97, 97, 256)])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_library_for_arbitrary_text(tokenizer, library_ids, texts):
    assert tokenizer.encode(pa.array(texts)).tolist() == [
        library_ids(text) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_rank_file_encoding_matches_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=8)) for _ in range(5000)),
        generate_prose(0, 500),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(500)]
    actual = bpe.load_tokenizer(path).encode(pa.array(texts)).tolist()
    assert actual == [reference.encode_ordinary(text) for text in texts]


def test_rejects_rank_file_with_token_unreachable_by_merges(tmp_path):
    lines = (
        b"%s %d" % (base64.b64encode(token), n)
        for n, token in enumerate([*BYTES, b"abc"])
    )
    (tmp_path / "gap.tiktoken").write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="abc"):
        bpe.load_tokenizer(tmp_path / "gap.tiktoken")


def test_edge_case_rows_round_trip(spark, tokenizer, library_ids):
    rows = [*edge_case_rows(), (1, "a" * 20_000), (2, "before<|endoftext|> after")]
    encoded = make_documents(spark, rows).select(
        "doc_id", bpe.encode("text", tokenizer).alias("ids")
    )
    decoded = encoded.withColumn("text", bpe.decode("ids", tokenizer))
    assert_same_rows(
        decoded, [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    )
    assert values(make_documents(spark, []), bpe.encode("text", tokenizer)) == []


def test_decode_matches_library_for_incomplete_characters_and_unknown_ids(
    spark, tokenizer, library_tokenizer, library_ids
):
    sequences = [library_ids("漢字")[:1], library_ids("a😀b")[2:], [64, 99_999, 65], []]
    df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*sequences, None, [64, None, -1]]]
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert values(df, bpe.decode("ids", tokenizer)) == [*expected, "", "a"]


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, tokenizer, library_ids
):
    # The invalid 0xFF byte is intentional.
    invalid_text = F.lit(b"a\xffb").cast("string")
    assert values(spark.range(1), bpe.encode(invalid_text, tokenizer)) == [
        library_ids("a\ufffdb")
    ]


def test_token_digests_match_reference_without_shuffle(spark, sample_dir, library_ids):
    expected = []
    for doc_id, text, *_ in collect_tuples(
        queries.read_table(spark, sample_dir, "documents")
    ):
        ids = np.array(library_ids(text), "<u4")
        digests = sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    digests = queries.token_digests(spark, sample_dir)
    assert_same_rows(digests, expected)
    assert "Exchange" not in physical_plan(digests)
