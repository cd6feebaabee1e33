"""Score documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. The most
frequent tokens form the network's vocabulary of units (see ``gru``). All others share one *rare*
unit, whose probability is distributed in proportion to their add-one smoothed counts. The model and
its add-one unigram baseline therefore cover the same outcomes: every training token, plus one
outcome for all unseen tokens.

Token counts are exact and stored in a table. Only a bounded number of frequent tokens is sent to
the tasks; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm import gru
from claimloom.llm.columns import CHUNK_BYTES, to_utf8_bytes
from claimloom.llm.frames import sum_over_partitions, materialize_work_table
from claimloom.llm.ragged import (
    as_binaries,
    as_lists,
    iter_chunks,
    flatten,
    lengths_to_offsets,
    row_sums,
)
from claimloom.operators.joins import salted_join

# Words are never empty, so the empty token is a safe end-of-text marker.
_END_TOKEN = b""
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        units: The maximum vocabulary size of the network. Must be below 65,535.
        min_count: The minimum count for a token to be included in that vocabulary.
        lookup_tokens: The maximum number of token counts sent to the tasks, at least ``units``.
        width: The hidden state size.
        lanes: The batch size, as the number of sequences that a task trains on at once.
        steps: The window length, in tokens, for truncated backpropagation through time.
        rounds: The number of parameter averaging rounds. Every document is used in at least one
            round.
        passes: The number of epochs, regardless of corpus size. Capped at ``rounds``.
        learning_rate: The initial Adam learning rate, which decays linearly across rounds.
    """

    units: int = 4096
    min_count: int = 5
    lookup_tokens: int = 2**18
    width: int = 16
    lanes: int = 512
    steps: int = 16
    rounds: int = 4
    passes: int = 4
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of frequent tokens, sent to every task.

    Attributes:
        counts: The training count of each token.
        units: The unit ID of each token, followed by the ID of the rare unit.
    """

    tokens: pa.Array
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each token's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: ``token`` and ``count`` for every training token.
        train_tokens: The total number of training tokens.
        total_weight: The sum of add-one smoothed counts over all outcomes.
        rare_weight: The sum of add-one smoothed counts over outcomes mapped to the rare unit.
    """

    counts: DataFrame
    train_tokens: int
    total_weight: int
    rare_weight: int
    lexicon: Lexicon
    network: gru.Network
    parameters: np.ndarray


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens, including end tokens, and each text's offset into it."""
    # A trailing space yields the empty end token. Trim leading whitespace to avoid a spurious one.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).view(pa.string()), "", " "
    )
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(padded))
    )
    return tokens.values.view(pa.binary()), tokens.offsets.to_numpy().astype(np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each binary ``token``, pre-aggregating before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [
                tokenize(texts)[0] for texts in iter_chunks(batch[0], CHUNK_BYTES)
            ]
            batch_counts = pa.chunked_array(tokens, pa.binary()).value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["token", "count"])

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_batches, "token binary, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on every token of every document.

    In each round, all tasks start from the same parameters and train on their partition of that
    round's documents. The results are averaged, weighted by token count. The parameters therefore
    depend slightly on the input partitioning, but the token counts do not.

    Null text is treated as empty, rows are not deduplicated, and other columns are ignored.
    Empty input produces an untrained model that can still score documents.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
    """
    counts = materialize_work_table(count_tokens(docs))
    n_distinct, train_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    total_weight = train_tokens + n_distinct + 1
    lexicon, weights = _build_lexicon(counts, total_weight, config)
    network = gru.Network(_class_bounds(weights), int(lexicon.units[0]), config.width)
    parameters = network.initial_parameters(weights, config.seed)

    first_round = F.pmod(F.xxhash64("doc_id"), config.rounds)
    # Unlike a work table, persisting preserves the partitioning, which the averages depend on.
    encoded = _encode_documents(docs, lexicon, network).persist(StorageLevel.DISK_ONLY)
    try:
        for round_index in range(config.rounds):
            in_round = F.pmod(round_index - first_round, config.rounds) < max(
                config.passes, 1
            )
            learning_rate = config.learning_rate * (1 - round_index / config.rounds)
            round_docs = encoded.where(in_round)
            parameters = _train_round(
                round_docs, lexicon, network, parameters, config, learning_rate
            )
    finally:
        encoded.unpersist()
    rare_weight = int(weights[lexicon.units[-1]])
    return LanguageModel(
        counts, train_tokens, total_weight, rare_weight, lexicon, network, parameters
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document without truncation. Null or empty text is scored as just the end token.

    Duplicate rows and null IDs are scored like any other row. Empty input gives empty output.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the add-one
        unigram log10 probability) and ``score`` (the model's log10 probability).
    """
    scored = _score_with_lexicon(docs, model.lexicon, model.network, model.parameters)
    scored = materialize_work_table(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    # Salt the join against skew: a token that was rare or unseen in training may be common here.
    occurrences = scored.select("row", F.explode("unlisted").alias("token"))
    unlisted_stats = (
        salted_join(occurrences, model.counts, "token", "inner")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
        .toDF("row", "more_known", "more_logs")
    )

    def add_unlisted(lexicon_col: str, unlisted_col: str) -> Column:
        return F.col(lexicon_col) + F.coalesce(unlisted_col, F.lit(0))

    base_score = add_unlisted("logs", "more_logs") - F.col("n_tokens") * math.log10(
        model.total_weight
    )
    rare_score = add_unlisted("rare_logs", "more_logs") - F.col("n_rare") * math.log10(
        model.rare_weight
    )
    return scored.join(unlisted_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        add_unlisted("n_known", "more_known").alias("n_known"),
        base_score.alias("base_score"),
        (F.col("unit_score") + rare_score).alias("score"),
    )


def _select_frequent_tokens(counts: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` tokens: the end token, then the rest by descending count.

    Tokens are selected in whole log-scale count buckets. Unlike a sort with a limit, this avoids
    sending every partition's top rows to a single task.
    """
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    is_end = F.col("token") == F.lit(_END_TOKEN)
    histogram = counts.where(~is_end).groupBy(bucket.alias("band")).count().toArrow()
    buckets, bucket_sizes = histogram.sort_by([("band", "descending")]).columns
    top_buckets = buckets.to_numpy()[np.cumsum(bucket_sizes) < max_tokens]
    selected = counts.where(is_end | bucket.isin(top_buckets.tolist())).withColumn(
        "is_end", is_end
    )
    sort_keys = [
        ("is_end", "descending"),
        ("count", "descending"),
        ("token", "ascending"),
    ]
    return selected.toArrow().sort_by(sort_keys) or pa.table(
        {"token": [_END_TOKEN], "count": [0]}
    )


def _build_lexicon(
    counts: DataFrame, total_weight: int, config: TrainingConfig
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon, with the end token first, and each unit's add-one smoothed count."""
    frequent = _select_frequent_tokens(counts, config.lookup_tokens)
    token_counts = frequent["count"].to_numpy()
    vocab_size = 1 + np.count_nonzero(
        token_counts[1 : config.units] >= config.min_count
    )
    weights = token_counts[:vocab_size] + 1
    weights = np.append(weights, max(total_weight - weights.sum(), 1))
    by_weight = np.argsort(-weights, kind="stable")
    vocab_indices = np.minimum(np.arange(len(token_counts) + 1), vocab_size)
    units = np.argsort(by_weight).astype(np.uint16)[vocab_indices]
    return (
        Lexicon(frequent["token"].combine_chunks(), token_counts, units),
        weights[by_weight],
    )


def _class_bounds(weights: np.ndarray) -> np.ndarray:
    """Split units into classes of similar total sqrt(count), so frequent ones get small classes."""
    cumulative = lengths_to_offsets(np.sqrt(weights).astype(np.int64))
    n_classes = math.isqrt(len(weights)) // 2 + 1
    return np.unique(
        np.searchsorted(cumulative, np.linspace(0, cumulative[-1], n_classes + 1))
    )


def _encode_documents(
    docs: DataFrame, lexicon: Lexicon, network: gru.Network
) -> DataFrame:
    """Encode each text as packed unit IDs, returning ``doc_id`` and ``units``."""
    in_vocab = slice(network.class_bounds[-1] - 1)
    lexicon = Lexicon(
        lexicon.tokens[in_vocab],
        lexicon.counts[in_vocab],
        lexicon.units[: in_vocab.stop + 1],
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for tokens, offsets in map(
                tokenize, iter_chunks(batch["text"], CHUNK_BYTES)
            ):
                units = lexicon.units.take(lexicon.look_up(tokens))
                packed.append(
                    as_binaries(units.view(np.uint8), offsets * units.itemsize)
                )
            yield batch.set_column(1, "units", pa.concat_arrays(packed))

    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    return texts.mapInArrow(encode_batches, texts.toDF("doc_id", "units").schema)


def _train_round(
    docs: DataFrame,
    lexicon: Lexicon,
    network: gru.Network,
    parameters: np.ndarray,
    config: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    unit_dtype = lexicon.units.dtype

    def unpack_units(batch: pa.RecordBatch) -> np.ndarray:
        return flatten(batch[0])[0].view(unit_dtype)

    def compute_weighted_delta(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shape = config.lanes, config.steps
        trained, n_tokens = gru.train(
            network, parameters, map(unpack_units, batches), *shape, learning_rate
        )
        return np.append(trained - parameters, 1) * n_tokens

    sums = sum_over_partitions(
        docs.select("units"), compute_weighted_delta, len(parameters) + 1
    )
    return parameters + (sums[:-1] / max(sums[-1], 1)).astype(np.float32)


def _score_with_lexicon(
    docs: DataFrame, lexicon: Lexicon, network: gru.Network, parameters: np.ndarray
) -> DataFrame:
    """Compute each document's partial scores and list its tokens missing from the lexicon."""
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)

    def summarize_chunk(
        tokens: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        units = lexicon.units.take(token_ids)
        token_log_counts = log_counts.take(token_ids)
        is_rare = units == lexicon.units[-1]
        unlisted = np.flatnonzero(token_ids < 0)
        summary = {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(token_log_counts > 0, offsets),
            "n_rare": row_sums(is_rare, offsets),
            "logs": row_sums(token_log_counts, offsets, np.float64),
            "rare_logs": row_sums(token_log_counts * is_rare, offsets, np.float64),
            "unlisted": as_lists(
                tokens.take(unlisted), np.searchsorted(unlisted, offsets)
            ),
        }
        return units, pa.record_batch(summary)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, chunk_offsets = zip(
                *map(tokenize, iter_chunks(batch["text"], CHUNK_BYTES))
            )
            # Each lookup hashes the whole lexicon, so look up all chunks in one call.
            token_ids = lexicon.look_up(pa.chunked_array(tokens))
            token_ids = np.split(
                token_ids, np.cumsum([len(chunk) for chunk in tokens])[:-1]
            )
            units, summaries = zip(
                *map(summarize_chunk, tokens, chunk_offsets, token_ids)
            )
            stats = pa.concat_batches(summaries)
            offsets = lengths_to_offsets(stats["n_tokens"].to_numpy())
            log_probs = network.log_likelihoods(
                parameters, np.concatenate(units), offsets
            )
            stats = stats.append_column(
                "unit_score", pa.array(log_probs / math.log(10))
            )
            yield stats.append_column("doc_id", batch["doc_id"])

    schema = (
        "n_tokens long, n_known long, n_rare long, logs double, rare_logs double, "
        "unlisted array<binary>, unit_score double, doc_id long"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(score_batches, schema)
