"""Queries that run the corpus operators on the tables in a data directory with standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import (
    bpe,
    embedding_dedup,
    language_model,
    neighbours,
    quality,
    simhash,
)
from claimloom.llm.columns import in_fold, to_utf8_bytes
from claimloom.llm.packing import pack_documents
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# (number of folds, index of the fold held out from training)
QUALITY_HOLD_OUT = (5, 0)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)
# Embeddings whose id is a multiple of this value are used as queries.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(
        ~in_fold("doc_id", *QUALITY_HOLD_OUT)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, embeddings, k=20)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer()
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text", tokenizer).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.ids_as_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        in_fold("doc_id", *QUALITY_HOLD_OUT).alias("held_out"),
        quality.quality_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= quality.DEFAULT_THRESHOLD).cast("int"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a digest of the kept text."""
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents"), window=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", *LANGUAGE_MODEL_HOLD_OUT)
    model = language_model.train_language_model(docs.where(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked by ``URL_RULES``, falling back to host reputation."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), bpe.load_tokenizer(), 1024
    )
    checksum = F.crc32(bpe.ids_as_bytes("ids")).alias("ids_crc32")
    position_columns = "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
