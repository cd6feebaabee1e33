"""Byte-level BPE encoding and decoding as column expressions. Neither shuffles anything.

A tokenizer file is compiled once into an automaton, whose size depends on the vocabulary alone
(about 15 MB for 50,000 merges), and is sent to the tasks with their code.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.llm.columns import CHUNK_BYTES, chunked_udf, to_utf8_bytes
from claimloom.llm.merge_automaton import MergeAutomaton, compile_merges
from claimloom.llm.ragged import (
    as_binaries,
    as_lists,
    flatten,
    lengths_to_offsets,
    row_sums,
    concat_ranges,
)
from claimloom.llm.word_splitting import character_kinds, word_starts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The bytes that tokenizer files write as themselves. The others take the characters from U+0100 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_ID_BYTES = 4
_RANK_FILE_SUFFIX = ".tiktoken"


class _Vocabulary(NamedTuple):
    """Each id's bytes, the merges as (left, right, joined) ids in order, and the added tokens."""

    labels: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[bytes, int]


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer, which works on the Arrow arrays inside a task.

    Attributes:
        version: The file's name and a digest of its content.
        labels: The bytes of each token, by id.
        added: The ids of the tokens that are recognised as a whole, such as the end of a text.
        kinds: The kind of each character, for the split into words.
    """

    version: str
    automaton: MergeAutomaton
    labels: pa.Array
    added: dict[bytes, int]
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of texts in valid UTF-8. Each distinct word is encoded once."""
        data, offsets = flatten(texts)
        added_start, added_stop, added_number = self._find_added(data, offsets)
        starts = word_starts(
            data, np.concatenate([offsets, added_start, added_stop]), self.kinds
        )
        starts[concat_ranges(added_start + 1, added_stop - added_start - 1)] = False
        bounds = np.flatnonzero(starts)

        words = as_binaries(data, bounds).dictionary_encode()
        paths = as_lists(*self.automaton.encode(*flatten(words.dictionary)))
        choices = words.indices.to_numpy().copy()
        choices[np.searchsorted(bounds, added_start)] = len(paths) + added_number
        added_paths = pa.array([[token] for token in self.added.values()], paths.type)
        ids, word_offsets = flatten(
            pa.concat_arrays([paths, added_paths]).take(choices)
        )
        return as_lists(ids, word_offsets[np.searchsorted(bounds, offsets)])

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        return self.encode(texts).value_lengths().cast(pa.int64())

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The starts, stops and numbers of the added tokens in the texts. The longest one wins."""
        numbers = {token: number for number, token in enumerate(self.added)}
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(numbers, key=len, reverse=True)))
        )
        found = []
        if numbers and pattern.search(data.data):
            for start, stop in zip(offsets, offsets[1:]):
                matches = pattern.finditer(data.data, start, stop)
                found += [(*match.span(), numbers[match[0]]) for match in matches]
        return np.array(found, np.int64).reshape(-1, 3).T


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Compile a byte-level BPE vocabulary. Executors need not see the file.

    It is a JSON file of the tokenizers library, whose truncation and padding settings are not used,
    or a ``.tiktoken`` file of ranks. The latter names no added tokens and no split pattern, so it
    must be meant for the split of ``word_splitting``.

    Args:
        path: By default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.

    Raises:
        ValueError: If the file describes another kind of tokenizer.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    return _compile_tokenizer(path.stem, path.suffix, path.read_bytes())


def sanitize_text(text: Column | str) -> Column:
    """A text as a tokenizer takes it: null is empty, and damaged UTF-8 becomes U+FFFD."""
    return to_utf8_bytes(F.make_valid_utf8(text))


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """The token ids of a whole text, of any length. A null or empty text has none.

    No special token is added, but one that is spelled out in the text gets its own id.
    """
    return chunked_udf(tokenizer.encode, "array<int>")(sanitize_text(text))


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """The number of ids that ``encode`` gives, without moving them."""
    return chunked_udf(tokenizer.count, "long")(sanitize_text(text))


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """The text of token ids, special tokens included.

    A null array is an empty text, null and unknown ids are skipped, and the bytes of an incomplete
    character become U+FFFD.
    """
    labels = tokenizer.labels

    def emit_labels(paths: pa.Array) -> pa.Array:
        arcs, offsets = flatten(paths)
        known = (arcs >= 0) & (arcs < len(labels))
        data, label_offsets = flatten(labels.take(arcs[known].astype(np.int32)))
        return as_binaries(
            data, label_offsets[lengths_to_offsets(row_sums(known, offsets))]
        )

    decoded = chunked_udf(emit_labels, "binary", CHUNK_BYTES // _ID_BYTES)(
        _coalesce_ids(ids)
    )
    return F.make_valid_utf8(decoded.cast("string"))


def ids_as_bytes(ids: Column | str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the usual layout of a token file."""

    def little_endian(paths: pa.Array) -> pa.Array:
        values, offsets = flatten(paths)
        return as_binaries(values.astype("<u4").view(np.uint8), offsets * _ID_BYTES)

    return chunked_udf(little_endian, "binary", CHUNK_BYTES // _ID_BYTES)(
        _coalesce_ids(ids)
    )


def _coalesce_ids(ids: Column | str) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))


@lru_cache(maxsize=4)
def _compile_tokenizer(name: str, suffix: str, content: bytes) -> Tokenizer:
    read = (
        _parse_tiktoken_ranks if suffix == _RANK_FILE_SUFFIX else _parse_tokenizer_json
    )
    labels, merges, added = read(content)
    automaton = compile_merges(labels, merges)
    for label, token_id in added.items():
        labels[token_id] = label
    version = f"{name}@{hashlib.sha256(content).hexdigest()[:12]}"
    return Tokenizer(
        version, automaton, pa.array(labels, pa.binary()), added, character_kinds()
    )


def _parse_tiktoken_ranks(content: bytes) -> _Vocabulary:
    entries = filter(None, map(bytes.split, content.splitlines()))
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    labels = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    ranks = {token: rank for rank, token in tokens.items()}
    merges = [_find_last_merge(label, ranks) for label in labels if len(label) > 1]
    return _Vocabulary(labels, merges, {})


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int, int]:
    """The merge that makes a token, from the two parts that the tokens before it leave of it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        joined = [ranks.get(left + right, math.inf) for left, right in pairwise(parts)]
        place = joined.index(min(joined))
        if joined[place] > ranks[token]:
            raise ValueError(f"The token {token!r} is no merge of two earlier ones.")
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
    return ranks[parts[0]], ranks[parts[1]], ranks[token]


def _parse_tokenizer_json(content: bytes) -> _Vocabulary:
    description = json.loads(content)
    _require_byte_level(description)
    vocabulary = description["model"]["vocab"]
    listed = description["model"]["merges"]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_byte = dict(enumerate(unprintable, start=0x100))
    added = {
        token["content"].encode(): token["id"] for token in description["added_tokens"]
    }

    labels = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
    for token, token_id in vocabulary.items():
        labels[token_id] = token.translate(to_byte).encode("latin-1", "ignore")
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in listed)
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    return _Vocabulary(labels, merges, added)


def _require_byte_level(description: dict) -> None:
    model = description["model"]
    split = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], split.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or split["add_prefix_space"]
        or not split.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")
