"""BPE merges as a deterministic automaton over tokens (Berglund, Martens and van der Merwe, 2024).

The initial automaton has one state, with a self-loop for each byte. Each merge ``u v`` is then
applied in priority order:

- a new arc ``uv`` is added with the same target state as ``v``;
- ``u`` is pointed at a copy of its old target, in which the arc ``v`` is redirected to ``uv``.

Each word has exactly one path with no redirected arc, and that path is its BPE encoding. The path
of each prefix is derived from those of shorter prefixes using only table lookups, so encoding needs
no rank comparisons or pair searches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from claimloom.llm.ragged import lengths_to_offsets, row_sums

# A copied state shares all but one page of its row with the original, which keeps the table small.
_PAGE_SIZE = 128
# With fewer words than this remaining, a per-word loop is faster than a vectorized step.
_SMALL_BATCH_WORDS = 8


@dataclass(frozen=True)
class MergeAutomaton:
    """Paged transition table. Arcs are indexed by token id, and a token's arcs share one target.

    Attributes:
        no_arc: Sentinel (last token id + 1) marking the start of a word and cells with no redirect.
        byte_arcs: The arc for each byte value.
        widths: The length of each arc in bytes.
        targets: The target state of each arc.
        columns: The table column of each arc. Arcs that no merge redirects share column 0.
        rows: The page indices that make up each state's row.
        pages: The table cells: ``no_arc``, or the merged arc that replaces a redirected one.
    """

    no_arc: int
    byte_arcs: np.ndarray
    widths: np.ndarray
    targets: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    pages: np.ndarray

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their token ids and offsets."""
        # Each word prefix, including the empty one, has a slot for the last arc of its path.
        arcs = np.insert(self.byte_arcs[data], offsets[:-1], self.no_arc)
        slot_offsets = offsets + np.arange(len(offsets))
        slots = slot_offsets[:-1] + 1
        stops = slot_offsets[1:]
        while len(slots) >= _SMALL_BATCH_WORDS:
            self._advance_all(arcs, slots)
            unfinished = slots + 1 < stops
            slots = slots[unfinished] + 1
            stops = stops[unfinished]
        for slot, stop in zip(slots, stops):
            self._advance_one(arcs, range(slot, stop))

        on_path = np.zeros(len(arcs), bool)
        slots = slot_offsets[1:] - 1
        while len(slots):
            on_path[slots] = True
            slots = slots - self.widths[arcs[slots]]
            slots = slots[arcs[slots] != self.no_arc]
        return arcs[on_path], lengths_to_offsets(row_sums(on_path, slot_offsets))

    def _cell(
        self, arcs: np.ndarray, slot: np.ndarray | int, arc: np.ndarray
    ) -> np.ndarray:
        """Look up an arc ending at ``slot`` in the table row of its source state."""
        state = self.targets[arcs[slot - self.widths[arc]]]
        column = self.columns[arc]
        return self.pages[
            self.rows[state, column // _PAGE_SIZE], column & (_PAGE_SIZE - 1)
        ]

    def _advance_all(self, arcs: np.ndarray, slots: np.ndarray) -> None:
        arc = arcs[slots]
        while len(slots):
            merged = self._cell(arcs, slots, arc)
            redirected = np.flatnonzero(merged != self.no_arc)
            slots, arc = slots[redirected], merged[redirected]
            arcs[slots] = arc

    def _advance_one(self, arcs: np.ndarray, slots: range) -> None:
        for slot in slots:
            while (merged := self._cell(arcs, slot, arcs[slot])) != self.no_arc:
                arcs[slot] = merged


def compile_merges(
    vocab: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> MergeAutomaton:
    """Build the automaton by applying each merge in priority order.

    Args:
        vocab: The bytes of each token, indexed by id. Must include every single-byte token.
        merges: ``(left, right, merged)`` token ids, in descending priority.

    Raises:
        ValueError: If a byte has no token, or the merges are not in a valid training order.
    """
    no_arc = len(vocab)
    byte_arcs = {token[0]: arc for arc, token in enumerate(vocab) if len(token) == 1}
    if len(byte_arcs) < 256:
        raise ValueError("The vocabulary must have a token for every byte.")
    right_ids = sorted({right for _, right, _ in merges})
    columns = np.zeros(no_arc + 1, np.int32)
    columns[right_ids] = 1 + np.arange(len(right_ids))

    cell_dtype = np.min_scalar_type(max(no_arc, len(merges)))
    rows = np.zeros((len(merges) + 1, len(right_ids) // _PAGE_SIZE + 1), cell_dtype)
    pages = np.full((len(merges) + 1, _PAGE_SIZE), no_arc, cell_dtype)
    targets = np.zeros(no_arc + 1, np.int32)
    defined_ids = set(byte_arcs.values())
    for new_state, (left, right, merged) in enumerate(merges, start=1):
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"Merge {new_state} does not make a new token from two earlier ones."
            )
        defined_ids.add(merged)
        page, cell = divmod(columns[right], _PAGE_SIZE)
        row = rows[targets[left]]
        if pages[row[page], cell] != no_arc:
            # An earlier merge always separates this pair, so this merge never applies.
            continue
        rows[new_state], pages[new_state] = row, pages[row[page]]
        rows[new_state, page], pages[new_state, cell] = new_state, merged
        targets[merged] = targets[right]
        targets[left] = new_state

    # Drop unreachable states and unreferenced pages.
    states, targets = np.unique(targets, return_inverse=True)
    rows = rows[states]
    used_pages = np.zeros(len(pages), bool)
    used_pages[rows] = True
    return MergeAutomaton(
        no_arc=no_arc,
        byte_arcs=np.array([byte_arcs[byte] for byte in range(256)], np.int32),
        widths=np.array([*map(len, vocab), 0], np.int32),
        targets=targets.astype(np.int32),
        columns=columns,
        rows=(np.cumsum(used_pages) - 1).astype(cell_dtype)[rows],
        pages=pages[used_pages],
    )
