"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "digest",
    "edges",
    "kept",
    "score",
    "ids",
    "fingerprint",
    "identity",
)

_SYLLABLES = (
    "an",
    "ber",
    "cho",
    "di",
    "él",
    "fu",
    "gar",
    "hi",
    "jo",
    "kü",
    "la",
    "mon",
)
_STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is")


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random pseudo-words and stop words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence_words = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def edge_case_rows(long_text_words: int = 6000) -> list[tuple]:
    """Return null, empty, blank, short and long texts, a duplicate row, and duplicate and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Two words",
        "É é 漢字😀\x00 it's",
        generate_prose(1, long_text_words),
    ]
    rows = [(900 + n, text) for n, text in enumerate(texts)]
    return [
        *rows,
        *[(910, generate_prose(2))] * 2,
        (910, generate_prose(3)),
        (None, generate_prose(2)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a two-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2))


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, using breadth-first search."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            component = [start]
            for row in component:
                component += [
                    n
                    for n, edge in enumerate(adjacency[row])
                    if edge and n not in component
                ]
            non_null_ids = [ids[row] for row in component if ids[row] is not None]
            min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[row] for row in range(len(ids))]
