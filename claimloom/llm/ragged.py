"""Task-local helpers for ragged arrays, stored as a flat array of values plus row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout for strings and
lists, so most conversions are zero-copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of non-null lists or strings. Null numbers become NaN."""
    if pa.types.is_list(rows.type):
        offsets = rows.offsets.to_numpy().astype(np.int64)
        return rows.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def iter_row_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_size`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(rows: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Split a string or list array into chunks of about ``chunk_size`` values to bound memory."""
    return (
        rows[row_slice] for row_slice in iter_row_slices(flatten(rows)[1], chunk_size)
    )
