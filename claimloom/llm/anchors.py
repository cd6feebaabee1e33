"""Split texts into excerpts by minimizer so that identical windows can be grouped together.

A *window* is a fixed number of consecutive bytes. Its *anchor* (minimizer) is the minimum hash of
its shorter fixed-length substrings, so it depends only on the window's content. An *excerpt* is a
run of consecutive windows that share an anchor. Every window belongs to exactly one excerpt.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimloom.llm.ragged import concat_ranges

# Windows are hashed in blocks that fit in the CPU cache.
_BLOCK_WINDOWS = 15_000
_POSITION_MASK = np.uint64(2**20 - 1)
_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
_MULTIPLIERS = np.random.default_rng(1).integers(
    2**64, size=20, dtype=np.uint64
) | np.uint64(1)


class Excerpts(NamedTuple):
    """Runs of consecutive windows, stored as parallel arrays with one element per excerpt.

    Attributes:
        starts: The offset of the first window.
        windows: The number of windows.
        anchors: The anchor hash shared by the windows.
        recurring: Whether the anchor occurs more than once. If not, all its windows are distinct.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray


def extract_excerpts(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Excerpts:
    """Split each text into its own excerpts. ``window`` and ``anchor`` are lengths in bytes."""
    eligible = np.flatnonzero(np.diff(offsets) >= window)
    if not len(eligible):
        return Excerpts(eligible, eligible, eligible, eligible.astype(bool))
    positions, hashes = _find_anchors(data, window, anchor)
    text_starts = offsets[eligible]
    text_limits = offsets[eligible + 1] - window + 1
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    is_boundary[text_starts] = is_boundary[text_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, stops = boundaries[:-1], boundaries[1:]
    within_text = text_starts.searchsorted(starts, "right") > text_limits.searchsorted(
        starts, "right"
    )
    starts = starts[within_text]
    stops = stops[within_text]

    # Periodic text can keep the same anchor indefinitely, so split long runs into chunks.
    max_windows = window - anchor + 1
    chunk_counts = (stops - starts - 1) // max_windows + 1
    starts = np.repeat(starts, chunk_counts) + max_windows * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    stops = np.minimum(starts + max_windows, np.repeat(stops, chunk_counts))
    recurring = positions[starts] != positions[stops - 1]
    return Excerpts(starts, stops - starts, hashes[starts].view(np.int64), recurring)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every offset."""
    hashes = _BYTE_HASHES.take(data)
    for step, multiplier in zip(_doubling_steps(length), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _find_anchors(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's first position and its hash for the window at every offset."""
    num_windows = len(data) - window + 1
    positions = np.empty(num_windows, np.int32)
    anchors = np.empty(num_windows, np.uint64)
    for start in range(0, num_windows, _BLOCK_WINDOWS):
        hashes = substring_hashes(
            data[start : start + _BLOCK_WINDOWS + window - 1], anchor
        )
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - anchor + 1):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        min_indices = (rolling_min & _POSITION_MASK).view(np.int64)
        positions[start : start + len(min_indices)] = start + min_indices
        anchors[start : start + len(min_indices)] = hashes.take(min_indices)
    return positions, anchors


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``length``, at most doubling it each step."""
    return [
        min(2**power, length - 2**power) for power in range((length - 1).bit_length())
    ]
