"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are read once, and all later steps operate on 64-bit fingerprints. Exact duplicates share a
fingerprint, so any number of them contributes a single row to the join in ``hamming_trie``.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import alias_columns
from claimloom.llm.columns import chunked_udf, to_utf8_bytes
from claimloom.llm.frames import with_component_ids, materialize_work_table
from claimloom.llm.hamming_trie import find_hamming_edges

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if the text has fewer. An output bit is 1 if it
    is set in more than half of the shingles' XXH64 hashes, counting duplicates. Null text and text
    without words hash to 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in texts.tolist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return chunked_udf(compute_simhash, "long")(to_utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components by the Hamming distance of their fingerprints.

    Null texts and texts without words have fingerprint 0 and are clustered like any other. Each row
    is assigned by its own text, even if the row or its id is duplicated. A null id is never chosen
    as the component id if the component has a non-null id. Other columns are ignored, and empty
    input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.

    Returns:
        ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component).
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _cluster_by_fingerprint(fingerprints, "doc_id", max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` cluster, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the hash of the text, then by the hash
    of the whole row.
    """
    keys = {
        "no_id": F.isnull("doc_id"),
        "id": F.coalesce("doc_id", F.lit(0)),
        "digest": F.xxhash64(to_utf8_bytes("text")),
    }
    doc_key = F.struct(*alias_columns(keys)).alias("identity")
    fingerprints = docs.select(
        doc_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    canonical_keys = (
        _cluster_by_fingerprint(fingerprints, "identity", max_distance)
        .select("component_id.*")
        .distinct()
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    unique_docs = (
        docs.select(*alias_columns(keys), F.struct("*").alias("row"))
        .groupBy(*keys)
        .agg(min_hash_row)
    )
    return unique_docs.join(canonical_keys, list(keys), "left_semi").select("row.*")


def _cluster_by_fingerprint(
    fingerprints: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    fingerprints = materialize_work_table(fingerprints)
    edges = find_hamming_edges(
        materialize_work_table(fingerprints.select("fingerprint").distinct()),
        max_distance,
    )
    return with_component_ids(fingerprints, "fingerprint", edges, id_col)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return 2 * bit_counts > num_shingles
