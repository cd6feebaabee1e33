"""Exact substring deduplication of a corpus using suffix arrays.

Building one suffix array for the whole corpus would take one iteration, and one corpus scan, per
byte of the longest document. Instead, the corpus is partitioned into collections of short strings
so that identical windows always land in the same collection:

1. Split texts into excerpts (see ``anchors``) and shuffle only their anchors. An excerpt with a
   unique anchor cannot contain a repeat. The remaining excerpts are *candidates*.
2. Partition candidates into collections by anchor. Identical candidates are deduplicated, keeping
   the earliest position.
3. Sort each collection's suffixes (see ``collection_bwt``). Adjacent suffixes whose common prefix
   is at least a window long start with the same window, and the earliest is its *first occurrence*.
   Excerpts that provably share no window with any other are excluded from the sort.
4. Mark all other windows of each candidate as repeats.

An anchor inside a very common line is a hot key, with too many distinct excerpts for one
collection. Those excerpts go through the same steps again, using each full window as its anchor.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.anchors import extract_excerpts, substring_hashes
from claimloom.llm.collection_bwt import build_index
from claimloom.llm.columns import CHUNK_BYTES, to_utf8_bytes
from claimloom.llm.frames import repartition_for_compute, materialize_work_table
from claimloom.llm.ragged import (
    as_binaries,
    flatten,
    lengths_to_offsets,
    row_sums,
    iter_row_slices,
    concat_ranges,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.storage import qualify_path, create_work_folder

# Documents are ordered by id, with ties broken by text digest. Each searched text is either a whole
# document or an excerpt, and ``base`` is its offset within the document.
_DOCUMENT_KEYS = ("rank", "digest")
_TEXT_KEYS = (*_DOCUMENT_KEYS, "base")
_POSITION_KEYS = (*_DOCUMENT_KEYS, "start")
_NULL_ID_RANK = 2**63 - 1
_ANCHOR_BYTES, _COLLECTION_SIZE = 32, 8192
_RESULT_SCHEMA = "spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    anchor: int = _ANCHOR_BYTES,
    collection_size: int = _COLLECTION_SIZE,
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows may overlap but never span documents, and are always matched against the original input.

    Null text is treated as empty, and texts shorter than a window are unchanged. Text length is
    unlimited. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort last. Empty input
    produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are preserved unless they have
            the same name as an output column.
        window: Minimum length of a repeat, in bytes.
        anchor: Anchor length in bytes. Shorter anchors produce fewer excerpts but more candidates.
        collection_size: Approximate number of excerpts sorted together. Does not affect results.

    Returns:
        The input rows with ``spans`` (``start`` and ``stop`` of each maximal removed byte range)
        and ``kept`` (the remaining bytes, which may contain partial characters).
    """

    def remove_spans(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        rows = (
            _remove_repeated_spans(*row, window)
            for row in zip(texts.tolist(), boundary_lists.tolist())
        )
        spans, remaining_bytes = zip(*rows)
        span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        fields = [pa.array(spans, span_type), pa.array(remaining_bytes, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["spans", "kept"])

    result = F.arrow_udf(remove_spans, _RESULT_SCHEMA)(
        to_utf8_bytes("row.text"), "edges"
    )
    row = (
        F.col("row")
        .withField("spans", result["spans"])
        .withField("kept", result["kept"])
    )
    annotated = _with_repeat_boundaries(docs, window, anchor, collection_size)
    return annotated.select(row.alias("row")).select("row.*")


def without_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Return the documents with repeats removed from ``text``, as defined by ``remove_repeats``.

    Partially removed characters are dropped entirely, as are documents whose whole text is removed.
    Texts without repeats, including null and empty ones, are unchanged.
    """

    def deduplicate_text(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        rows = zip(texts.tolist(), boundary_lists.tolist())
        remaining_bytes = (
            boundaries and _remove_repeated_spans(text, boundaries, window)[1]
            for text, boundaries in rows
        )
        return pa.array(
            [data and data.decode(errors="ignore") for data in remaining_bytes],
            pa.string(),
        )

    annotated = _with_repeat_boundaries(
        docs, window, min(_ANCHOR_BYTES, window), _COLLECTION_SIZE
    )
    deduplicated = annotated.withColumn(
        "rest",
        F.arrow_udf(deduplicate_text, "string")(to_utf8_bytes("row.text"), "edges"),
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    # Drop rows with a generator because a filter would make Spark evaluate the UDF twice.
    return deduplicated.select(
        F.inline(F.when(~F.col("rest").eqNullSafe(""), F.array(row)))
    )


def _with_repeat_boundaries(
    docs: DataFrame, window: int, anchor: int, collection_size: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its repeat boundaries (or null) in ``edges``."""
    if not 0 < anchor <= window:
        raise ValueError(
            "An anchor must have at least one byte, and no more than a window."
        )
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK))
    digest = F.xxhash64(to_utf8_bytes("text"))
    texts = docs.select(rank, digest, F.lit(0), to_utf8_bytes("text")).toDF(
        *_TEXT_KEYS, "text"
    )
    boundaries = materialize_work_table(
        _compute_repeat_boundaries(
            _find_repeated_windows(texts, window, anchor, collection_size)
        )
    )
    keyed_docs = docs.select(rank, digest, F.struct("*")).toDF(*_DOCUMENT_KEYS, "row")
    return keyed_docs.join(boundaries, list(_DOCUMENT_KEYS), "left")


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor: int, collection_size: int
) -> DataFrame:
    """Return window ranges whose signs sum to 1 for repeated windows and to 0 elsewhere."""
    candidates = materialize_work_table(_find_candidate_excerpts(texts, window, anchor))
    excerpts = materialize_work_table(
        _deduplicate_excerpts(texts.join(candidates, list(_TEXT_KEYS)), window)
    )
    ranges = _with_sign(candidates.select(*_DOCUMENT_KEYS, F.inline("excerpts")), 1)

    anchor_counts = excerpts.groupBy("anchor").count()
    hot_anchors = materialize_work_table(
        anchor_counts.where(F.col("count") > collection_size).select("anchor")
    )
    if anchor < window and not hot_anchors.isEmpty():
        hot_excerpts = lookup_join(excerpts, hot_anchors, "anchor", "left_semi")
        excerpts = lookup_join(excerpts, hot_anchors, "anchor", "left_anti")
        hot_texts = materialize_work_table(
            hot_excerpts.select(*_POSITION_KEYS, "text")
            .toDF(*_TEXT_KEYS, "text")
            .repartition(*_TEXT_KEYS)
        )
        refined_ranges = _find_repeated_windows(
            hot_texts, window, window, collection_size
        )
        ranges = ranges.union(_with_sign(hot_excerpts, -1)).union(refined_ranges)
    return ranges.union(
        _with_sign(_find_first_occurrences(excerpts, window, collection_size), -1)
    )


def _with_sign(ranges: DataFrame, sign: int) -> DataFrame:
    return ranges.select(*_POSITION_KEYS, "windows", F.lit(sign).alias("sign"))


def _find_candidate_excerpts(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Collect each text's excerpts whose anchor occurs more than once, omitting texts with none."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_row_slices(flatten(batch["text"])[1], CHUNK_BYTES):
                data, offsets = flatten(batch["text"][chunk])
                starts, window_counts, anchors, recurring = extract_excerpts(
                    data, offsets, window, anchor
                )
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                keys = batch[chunk].select(_TEXT_KEYS).take(row_indices)
                _, first_indices, counts = np.unique(
                    anchors, return_index=True, return_counts=True
                )
                weights = np.zeros(len(anchors), np.int32)
                weights[first_indices] = counts + recurring[first_indices]
                starts = starts - offsets[row_indices] + keys["base"].to_numpy()
                values = [
                    starts.astype(np.int32),
                    window_counts.astype(np.int32),
                    weights,
                    anchors,
                ]
                names = [*_TEXT_KEYS, "start", "windows", "weight", "anchor"]
                yield pa.record_batch(keys.columns + values, names)

    schema = "rank long, digest long, base int, start int, windows int, weight int, anchor long"
    # Within each text chunk, one excerpt per anchor holds the anchor's count. The rest are known
    # candidates and are partitioned by position, so that a frequent anchor does not cause skew.
    is_known_candidate = F.col("weight") == 0
    partition_key = F.when(is_known_candidate, F.xxhash64(*_POSITION_KEYS)).otherwise(
        F.col("anchor")
    )
    return (
        texts.mapInArrow(extract_anchors, schema)
        .withColumn("total", F.sum("weight").over(Window.partitionBy(partition_key)))
        .where(is_known_candidate | (F.col("total") > 1))
        .groupBy(*_TEXT_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "windows", "anchor"))).alias(
                "excerpts"
            )
        )
    )


def _deduplicate_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return the bytes and earliest position of each distinct excerpt listed in ``excerpts``."""

    def extract_excerpt_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten(batch["text"])
            excerpts = batch["excerpts"].flatten()
            row_indices = batch["excerpts"].value_parent_indices()
            for chunk_start in range(0, len(excerpts), _COLLECTION_SIZE):
                chunk = slice(chunk_start, chunk_start + _COLLECTION_SIZE)
                rank, digest, base = (
                    batch.select(_TEXT_KEYS).take(row_indices[chunk]).columns
                )
                start, window_counts, anchor = excerpts[chunk].flatten()
                lengths = window_counts.to_numpy() + window - 1
                byte_starts = (
                    offsets[row_indices[chunk].to_numpy()]
                    + start.to_numpy()
                    - base.to_numpy()
                )
                text = as_binaries(
                    data[concat_ranges(byte_starts, lengths)],
                    lengths_to_offsets(lengths),
                )
                names = [*_POSITION_KEYS, "anchor", "text"]
                yield pa.record_batch([rank, digest, start, anchor, text], names)

    schema = "rank long, digest long, start int, anchor long, text binary"
    # Adjacent excerpts overlap, so they compress well in a table. Materializing them releases the
    # texts' shuffle data before the excerpts themselves are shuffled.
    return (
        materialize_work_table(texts.mapInArrow(extract_excerpt_bytes, schema))
        .groupBy("anchor", "text")
        .agg(F.min(F.struct(*_POSITION_KEYS)).alias("place"))
        .select(
            "place.*",
            (F.length("text") - window + 1).alias("windows"),
            "anchor",
            "text",
        )
    )


def _find_first_occurrences(
    excerpts: DataFrame, window: int, collection_size: int
) -> DataFrame:
    """Return the ranges of windows that have no earlier occurrence among the excerpts."""
    spark = excerpts.sparkSession
    work_dir = qualify_path(spark, create_work_folder(spark))

    def search_collection(collection: pa.Table) -> pa.Table:
        collection = collection.sort_by(
            [(name, "ascending") for name in _POSITION_KEYS]
        )
        window_counts = collection["windows"].to_numpy()
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        first_indices = np.flatnonzero(
            _is_first_occurrence(collection["text"].combine_chunks(), window, work_dir)
        )
        run_starts = np.flatnonzero(
            np.diff(first_indices + row_indices[first_indices], prepend=-2) > 1
        )
        starts = concat_ranges(collection["start"].to_numpy(), window_counts)[
            first_indices[run_starts]
        ]
        ranges = [
            starts.astype(np.int32),
            np.diff(run_starts, append=len(first_indices)).astype(np.int32),
        ]
        doc_keys = collection.select(_DOCUMENT_KEYS).take(
            row_indices[first_indices[run_starts]]
        )
        return pa.table(doc_keys.columns + ranges, [*_POSITION_KEYS, "windows"])

    num_collections = excerpts.count() // collection_size + 1
    bucketed = excerpts.withColumn(
        "collection", F.pmod(F.xxhash64("anchor"), num_collections)
    )
    return (
        repartition_for_compute(bucketed, "collection")
        .groupBy("collection")
        .applyInArrow(
            search_collection, "rank long, digest long, start int, windows int"
        )
    )


def _is_first_occurrence(excerpts: pa.Array, window: int, work_dir: str) -> np.ndarray:
    """Return a mask over a collection's windows that marks the first occurrence of each."""
    data, offsets = flatten(excerpts)
    window_counts = np.diff(offsets) - window + 1
    # Skip excerpts whose window hashes are all unique, as they would only slow each sort iteration.
    hashes = substring_hashes(data, window)[concat_ranges(offsets[:-1], window_counts)]
    _, hash_ids, hash_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    has_shared_hash = (
        row_sums(hash_counts[hash_ids] > 1, lengths_to_offsets(window_counts)) > 0
    )
    is_first = np.repeat(~has_shared_hash, window_counts)
    if has_shared_hash.any():
        index = build_index(*flatten(excerpts.filter(has_shared_hash)), work_dir)
        content_ids = np.cumsum(index.common < window)[
            index.positions(window_counts[has_shared_hash])
        ]
        is_first[
            np.flatnonzero(~is_first)[np.unique(content_ids, return_index=True)[1]]
        ] = True
    return is_first


def _compute_repeat_boundaries(ranges: DataFrame) -> DataFrame:
    """Return the alternating start and stop offsets of each document's runs of repeated windows."""

    def make_event(offset: Column, delta: Column) -> Column:
        return F.struct(offset.alias("offset"), delta.alias("change"))

    start, sign = F.col("start"), F.col("sign")
    events = F.array(
        make_event(start, sign), make_event(start + F.col("windows"), -sign)
    )
    return (
        ranges.select(*_DOCUMENT_KEYS, F.inline(events))
        .groupBy(*_DOCUMENT_KEYS, "offset")
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("offset")).alias("edges"))
    )


def _remove_repeated_spans(
    text: bytes, boundaries: list[int] | None, window: int
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the merged byte spans covered by repeated windows, and the text without them."""
    byte_offsets = [0]
    for start, stop in zip(boundaries[::2], boundaries[1::2]) if boundaries else ():
        if len(byte_offsets) > 1 and start <= byte_offsets[-1]:
            byte_offsets[-1] = stop + window - 1
        else:
            byte_offsets += [start, stop + window - 1]
    spans = list(zip(byte_offsets[1::2], byte_offsets[2::2]))
    return spans, b"".join(
        text[a:b] for a, b in zip(byte_offsets[::2], [*byte_offsets[1::2], len(text)])
    )
