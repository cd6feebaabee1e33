"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013) with the LCP extension of Cox, Garofalo,
Rosone and Sciortino (2016). Each round inserts one more symbol of every string, from the last
column to the first. The partial result is a *generation*: a file that stores the preceding symbol
and LCP value of each suffix sorted so far. A round reads one generation and writes the next
sequentially, one block at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from claimloom.llm.ragged import lengths_to_offsets

_ALPHABET = np.arange(256, dtype=np.uint32)
_BLOCK_SUFFIXES = 2**18
_SYMBOL_SHIFT = 24
# Block positions must fit below a key's symbol bits, even if one block gets a round's insertions.
MAX_STRINGS = 2**22

# The BWT symbols and LCP values of consecutive suffixes.
Block = tuple[np.ndarray, np.ndarray]


class SuffixIndex(NamedTuple):
    """The sorted suffixes of a collection, starting with one empty suffix per string.

    Attributes:
        symbols: The symbol preceding each suffix. Undefined for full-length suffixes.
        common: The LCP length of each suffix with the previous suffix.
        whole: The position of each string's full-length suffix.
    """

    symbols: np.ndarray
    common: np.ndarray
    whole: np.ndarray

    def positions(self, counts: np.ndarray) -> np.ndarray:
        """Return the positions of each string's ``counts`` longest suffixes, grouped by string."""
        symbols = self.symbols.astype(np.uint16)
        symbols[self.whole] = len(_ALPHABET)
        inverse_lf = np.argsort(symbols, kind="stable")
        offsets = lengths_to_offsets(counts)
        suffix_positions = np.empty(offsets[-1], np.int64)
        string_ids = np.arange(len(counts))
        current_positions = self.whole
        for column in range(counts.max()):
            is_active = counts[string_ids] > column
            string_ids = string_ids[is_active]
            current_positions = current_positions[is_active]
            suffix_positions[offsets[string_ids] + column] = current_positions
            current_positions = inverse_lf[current_positions - len(self.whole)]
        return suffix_positions


class _RoundUpdates(NamedTuple):
    """A round's insertions and LCP updates, sorted by position in the output generation."""

    strings: np.ndarray
    inserted_at: np.ndarray
    revised_at: np.ndarray
    revised_common: np.ndarray


class _GenerationStore:
    """Stores the current generation as an Arrow IPC stream in a dedicated directory."""

    def __init__(
        self, file_system: FileSystem, folder: str, common_type: np.dtype
    ) -> None:
        self._file_system = file_system
        self._folder = folder
        self._number = 0
        self._empty = np.empty(0, np.uint8), np.empty(0, common_type)
        self._schema = pa.schema(
            {"symbol": pa.uint8(), "common": pa.from_numpy_dtype(common_type)}
        )

    def read(self) -> Iterator[Block]:
        if not self._number:
            yield self._empty
            return
        with self._file_system.open_input_stream(
            f"{self._folder}/{self._number}"
        ) as file:
            for block in pa.ipc.open_stream(file):
                yield block[0].to_numpy(), block[1].to_numpy()

    def replace(self, blocks: Iterable[Block]) -> None:
        with self._file_system.open_output_stream(
            f"{self._folder}/{self._number + 1}"
        ) as file:
            with pa.ipc.new_stream(file, self._schema) as writer:
                for block in blocks:
                    batch = pa.record_batch(list(block), schema=self._schema)
                    chunk_size = len(batch) // (len(batch) // _BLOCK_SUFFIXES + 1) + 1
                    for start in range(0, len(batch), chunk_size):
                        writer.write_batch(batch.slice(start, chunk_size))
        if self._number:
            self._file_system.delete_file(f"{self._folder}/{self._number}")
        self._number += 1


class _Round:
    """One pass over a generation that applies this round's updates and computes the next round's.

    A new suffix preceded by the symbol ``c`` is extended to one that starts with ``c``. Its rank
    among those suffixes is the number of earlier occurrences of ``c``. Its LCP is one plus the
    minimum LCP since the previous ``c``, and the same rule applies to the next ``c`` after it.
    """

    def __init__(self, updates: _RoundUpdates, new_symbols: np.ndarray) -> None:
        self._changes = updates
        self._new_symbols = new_symbols
        self._seen = np.zeros(len(_ALPHABET), np.int64)
        self._least_since = np.full(len(_ALPHABET), -1)
        self._notes: list[tuple[np.ndarray, ...]] = []

    def merge(self, blocks: Iterable[Block]) -> Iterator[Block]:
        """Apply this round's updates and yield the blocks of the next generation."""
        _, insert_positions, update_positions, updated_lcp = self._changes
        source_offsets = insert_positions - np.arange(len(insert_positions))
        num_read = num_inserted = 0
        for old_symbols, old_lcp in blocks:
            block_start = num_read + num_inserted
            num_read += len(old_symbols)
            insert_slice = slice(
                num_inserted, np.searchsorted(source_offsets, num_read, "right")
            )
            num_inserted = insert_slice.stop
            is_old = np.ones(num_read + num_inserted - block_start, bool)
            symbols = np.empty_like(is_old, np.uint8)
            lcp = np.zeros_like(is_old, old_lcp.dtype)
            new_positions = insert_positions[insert_slice] - block_start
            is_old[new_positions], symbols[new_positions] = (
                False,
                self._new_symbols[insert_slice],
            )
            symbols[is_old], lcp[is_old] = old_symbols, old_lcp
            update_slice = slice(
                *np.searchsorted(
                    update_positions, [block_start, num_read + num_inserted]
                )
            )
            lcp[update_positions[update_slice] - block_start] = updated_lcp[
                update_slice
            ]
            self._note(symbols, lcp, new_positions)
            yield symbols, lcp

    def next_changes(self, num_strings: int) -> _RoundUpdates:
        """Compute the updates for the next round, which has ``num_strings`` active strings."""
        symbols, ranks, lcp, is_new = map(np.concatenate, zip(*self._notes))
        order = np.argsort(symbols, kind="stable")
        positions = (num_strings + lengths_to_offsets(self._seen)[symbols] + ranks)[
            order
        ]
        active_ids = self._changes.strings[np.argsort(self._new_symbols, kind="stable")]
        new_ids = np.arange(len(active_ids), num_strings)
        insert_positions = np.concatenate([new_ids, positions[is_new[order]]])
        return _RoundUpdates(
            np.concatenate([new_ids, active_ids]),
            insert_positions,
            positions,
            lcp[order],
        )

    def _note(
        self, symbols: np.ndarray, common: np.ndarray, new_positions: np.ndarray
    ) -> None:
        """Record the rank and LCP of each symbol inserted in a block and of its next occurrence."""
        # Each sort key packs the symbol, its block position and an is-new flag in the lowest bit.
        keys = symbols.astype(np.uint32) << _SYMBOL_SHIFT
        keys |= np.arange(0, 2 * len(keys), 2, np.uint32)
        keys[new_positions] |= 1
        keys.sort()
        bucket_starts = keys.searchsorted(_ALPHABET << _SYMBOL_SHIFT)
        counts = np.diff(bucket_starts, append=len(keys))
        present_symbols = np.flatnonzero(counts)
        is_new = (keys.astype(np.uint8) & 1).view(bool)
        selected = is_new.copy()
        selected[1:] |= is_new[:-1]
        # A symbol's first occurrence may follow an insertion of that symbol in an earlier block.
        selected[bucket_starts[present_symbols]] = True
        selected = np.flatnonzero(selected)

        def get_end_offsets(key_indices: np.ndarray) -> np.ndarray:
            return ((keys[key_indices] & 2**_SYMBOL_SHIFT - 1) >> 1) + 1

        selected_symbols = (keys[selected] >> _SYMBOL_SHIFT).astype(np.uint8)
        ranks = selected - bucket_starts.take(selected_symbols)
        min_lcp = _range_minima(
            common,
            np.where(ranks, get_end_offsets(selected - 1), 0),
            get_end_offsets(selected),
        )
        is_first = ranks == 0
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[present_symbols]
        )
        self._notes.append(
            (
                selected_symbols,
                self._seen.take(selected_symbols) + ranks,
                min_lcp + 1,
                is_new[selected],
            )
        )

        last_indices = (bucket_starts + counts - 1)[present_symbols]
        self._least_since = np.minimum(self._least_since, common.min())
        self._least_since[present_symbols] = _range_minima(
            common, get_end_offsets(last_indices), len(common)
        )
        self._seen += counts


def build_index(data: np.ndarray, offsets: np.ndarray, folder: str) -> SuffixIndex:
    """Build a suffix index over byte strings, with one round per byte of the longest string.

    Args:
        folder: Scratch location for generation files, as a path or URI supported by ``pyarrow.fs``.
            They are written to a temporary subdirectory that is deleted afterwards.
    """
    lengths = np.diff(offsets)
    if not 0 < len(lengths) <= MAX_STRINGS:
        raise ValueError(f"A collection must have from 1 to {MAX_STRINGS} strings.")
    length_order = np.argsort(-lengths, kind="stable")
    starts = offsets[length_order]
    max_length = lengths.max()
    # A string becomes active, starting with its empty suffix, when the column equals its length.
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    initial_ids = np.arange(active_counts[max_length])
    updates = _RoundUpdates(initial_ids, initial_ids, initial_ids[:0], initial_ids[:0])
    preceding_symbols = np.insert(data, 0, 0)
    with _open_generation_store(folder, np.min_scalar_type(max_length + 1)) as store:
        for column in range(max_length, -1, -1):
            current_round = _Round(
                updates, preceding_symbols[starts[updates.strings] + column]
            )
            store.replace(current_round.merge(store.read()))
            if column:
                updates = current_round.next_changes(active_counts[column - 1])
        symbols, lcp = map(np.concatenate, zip(*store.read()))
    full_string_positions = np.empty(len(lengths), np.int64)
    full_string_positions[length_order[updates.strings]] = updates.inserted_at
    return SuffixIndex(symbols, lcp, full_string_positions)


@contextmanager
def _open_generation_store(
    folder: str, common_type: np.dtype
) -> Iterator[_GenerationStore]:
    file_system, temp_dir = FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}")
    file_system.create_dir(temp_dir)
    try:
        yield _GenerationStore(file_system, temp_dir, common_type)
    finally:
        file_system.delete_dir(temp_dir)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range. A range may be empty only at the end of the array."""
    # reduceat also reduces the gaps between ranges. Reversing the order makes those gaps empty.
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, stops
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    return np.minimum.reduceat(padded, bounds.ravel())[-2::-2].astype(np.int64)
