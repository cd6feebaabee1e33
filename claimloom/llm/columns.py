"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.llm.ragged import iter_chunks

# Approximate number of text bytes that a task processes at a time.
CHUNK_BYTES = 2**22


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of non-null texts or lists.

    Each chunk holds about ``chunk_size`` bytes or list elements.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_size))

    apply.__name__ = getattr(func, "__name__", "apply")
    return F.arrow_udf(apply, return_type)
