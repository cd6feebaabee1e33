"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null text is treated as empty, and empty input produces
empty output. See each operator for how it handles null ids and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import load_tokenizer
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality import fit_quality_model, filter_by_quality
from claimloom.llm.queries import read_table, training_labels
from claimloom.llm.repeats import without_repeats
from claimloom.llm.simhash import without_near_duplicates
from claimloom.session import build_session
from claimloom.sources.storage import store, create_work_folder, work_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of every passage of 100 bytes or more."""
    deduplicated = without_repeats(docs, window=100)
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids."""
    return pack_documents(docs, load_tokenizer(), capacity=1024)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Args:
        output_dir: Directory for one table per stage. Defaults to a temporary directory that
            lasts for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or create_work_folder(spark)
    for name, stage in STAGES:
        with work_scope():
            docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input, args.output).drop("ids").show()
