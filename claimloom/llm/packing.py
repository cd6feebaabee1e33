"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A document fills as many full windows as it can. Its remainder goes into the open or new window that
minimizes the sum, over all fill levels, of the squared number of open windows. This keeps a few
windows open at many levels, so that most later documents fit one exactly.

Each partition is tokenized and packed as a single stream, so no shuffle is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.bpe import Tokenizer, sanitize_text
from claimloom.llm.columns import CHUNK_BYTES
from claimloom.llm.ragged import as_lists, flatten, lengths_to_offsets, iter_row_slices

_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
# Low bits of a sequence id hold its index within the partition; high bits hold the partition id.
_SEQUENCE_BITS = 32
# To bound memory, a stream flushes its open windows once their total capacity exceeds this.
_OPEN_TOKENS = 2**23


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Online bin packer for one stream. Each window is a list of pieces, emitted once full."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = {}
        self._tokens = 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it completes."""
        self._tokens += len(document.ids)
        while len(document.ids) > self._capacity:
            full_piece, document = document.cut(self._capacity)
            yield [full_piece]
        # Copy the slice so that an open window does not keep a long document in memory.
        document = document._replace(ids=document.ids.copy())
        level = self.best_level(len(document.ids))
        window = [*self._open[level].pop(), document] if level else [document]
        self.levels[level] -= level > 0
        level += len(document.ids)
        if level == self._capacity:
            yield window
        else:
            self._open.setdefault(level, []).append(window)
            self.levels[level] += 1

    def best_level(self, length: int) -> int:
        """Pick the fill level for ``length`` tokens, 0 for a new window. Ties go to the fullest."""
        source_counts = self.levels[: self._capacity - length + 1]
        target_counts = self.levels[length:]
        # Empty and full windows are excluded from the objective, so those levels add no cost.
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close(self, max_padding: float) -> Iterator[list[Piece]]:
        """Flush all open windows and reset the packer.

        While the ratio of padding to packed tokens exceeds ``max_padding``, the emptiest window is
        split across the next emptiest ones, which saves the most padding per additional split.
        """
        windows = deque(
            window for level in sorted(self._open) for window in self._open[level]
        )
        total_padding = sum(self._gap(window) for window in windows)
        while (
            total_padding >= self._capacity
            and total_padding > max_padding * self._tokens
        ):
            pending_pieces = windows.popleft()
            total_padding -= self._capacity
            while pending_pieces:
                head, remainder = pending_pieces.pop().cut(self._gap(windows[0]))
                windows[0].append(head)
                if len(remainder.ids):
                    pending_pieces.append(remainder)
                if not self._gap(windows[0]):
                    yield windows.popleft()
        yield from windows
        self.levels[:], self._open, self._tokens = 0, {}, 0

    def _gap(self, window: list[Piece]) -> int:
        return self._capacity - sum(len(piece.ids) for piece in window)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Every token belongs to exactly one piece. A null or empty text produces only the end token, and
    a long text spans several sequences. Every row is treated as a document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces no pieces. The
    layout depends on partitioning but not on row order, so task retries produce the same output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        end_id: The token id appended to each document.
        max_padding: The padding-to-token ratio above which a stream splits additional documents
            when flushing its windows.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (in the sequence)
        and ``ids``.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")

    def iter_packed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[list[Piece]]]:
        packer = SumOfSquaresPacker(capacity)
        end_token = np.array([end_id], np.int32)
        for batch in batches:
            for row_slice in iter_row_slices(flatten(batch["text"])[1], CHUNK_BYTES):
                ids, offsets = flatten(tokenizer.encode(batch["text"][row_slice]))
                windows = []
                for doc_id, token_ids in zip(
                    batch["doc_id"][row_slice].tolist(), np.split(ids, offsets[1:-1])
                ):
                    windows += packer.add(
                        Piece(
                            doc_id,
                            len(token_ids) + 1,
                            0,
                            np.append(token_ids, end_token),
                        )
                    )
                yield windows
                if packer.levels.sum() * capacity > _OPEN_TOKENS:
                    yield list(packer.close(max_padding))
        yield list(packer.close(max_padding))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["stream"][0].as_py()
        ):
            next_id = partition_id << _SEQUENCE_BITS
            for windows in filter(None, iter_packed_windows(partition_batches)):
                yield _to_piece_batch(windows, next_id)
                next_id += len(windows)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text"), F.spark_partition_id()
    )
    texts = texts.toDF("doc_id", "text", "stream")
    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS) + ", ids array<int>"
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack_batches, schema)


def padded_length(length: Column, capacity: int) -> Column:
    """Return the length after padding: unchanged for a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(length) == 1, length).otherwise(capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per training sequence.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), ``boundaries`` (the piece offsets, for
        building an attention mask) and ``ids``, padded to ``padded_length``.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_count = (padded_length(F.col("n_tokens"), capacity) - F.col("n_tokens")).cast(
        "int"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_count)
        ).alias("ids"),
    )


def _to_piece_batch(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, token_ids in window:
            rows.append(
                (doc_id, start, len(token_ids), doc_tokens, sequence_id, offset)
            )
            ids.append(token_ids)
            offset += len(token_ids)
    columns = dict(
        zip(_PIECE_COLUMNS, (pa.array(values, pa.int64()) for values in zip(*rows)))
    )
    offsets = lengths_to_offsets(columns["length"].to_numpy())
    return pa.record_batch({**columns, "ids": as_lists(np.concatenate(ids), offsets)})
