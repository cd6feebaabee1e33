"""Check gradients against finite differences, probability normalization, and counts against SQL."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import gru, language_model, queries
from claimloom.llm.frames import sum_over_partitions, materialize_work_table
from claimloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from claimloom.llm.ragged import flatten
from claimloom.sql_checks import load_statement
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    values,
)

NETWORK = gru.Network(np.array([0, 1, 3, 6]), end_unit=2, width=3)
PARAMETERS = np.random.default_rng(0).normal(
    size=len(NETWORK.initial_parameters(np.ones(6), 0))
)


def _log_likelihoods(*texts, parameters=PARAMETERS):
    units = pa.array([[*text, NETWORK.end_unit] for text in texts])
    return NETWORK.log_likelihoods(parameters, *flatten(units))


def _reference_probabilities(history):
    """Compute the next-unit distribution for ``history`` directly from the GRU equations."""
    weights = NETWORK.view(PARAMETERS)
    state = np.zeros(3)
    for unit in [NETWORK.end_unit, *history]:
        x_proj = weights.inputs[unit].reshape(3, 3)
        h_proj = (weights.recurrent @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-x_proj[:2] - h_proj[:2]))
        state = (1 - update) * state + update * np.tanh(x_proj[2] + reset * h_proj[2])
    class_scores = np.exp(weights.classes @ state + weights.class_biases[:, 0])
    unit_scores = np.split(
        np.exp(weights.units @ state + weights.unit_biases[:, 0]), [1, 3]
    )
    class_probs = class_scores / class_scores.sum()
    return np.concatenate(
        [p * scores / scores.sum() for p, scores in zip(class_probs, unit_scores)]
    )


def _tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_hidden_state_persists_within_documents_and_resets_between_them(monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_TOKENS", 4)
    texts = [[0, 5, 5, 1], [], [3, 4, 0, 1] * 10]
    expected = [
        sum(
            math.log(_reference_probabilities(text[:n])[unit])
            for n, unit in enumerate([*text, 2])
        )
        for text in texts
    ]
    assert _reference_probabilities(texts[0]).sum() == pytest.approx(1)
    assert _log_likelihoods(*texts) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    texts = [[0, 5], [4], [1, 3, 3, 0]]
    batch = np.array([[2, 0, 5, 2, 4, 2], [2, 1, 3, 3, 0, 2]])
    gradient, _ = NETWORK.backpropagate(PARAMETERS, batch.T, np.ones((3, 2)))

    def loss(delta):
        return -_log_likelihoods(*texts, parameters=PARAMETERS + delta).sum()

    differences = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(PARAMETERS))
    ]
    assert gradient == pytest.approx(differences, abs=1e-6)


@pytest.mark.parametrize("offset", [0, 200, -200])
def test_scores_and_gradients_are_invariant_to_block_size_and_logit_offset(
    monkeypatch, offset
):
    window = np.random.default_rng(2).integers(6, size=(9, 7))
    state = np.zeros((3, 7))
    texts = [[0, 5, 5, 1], [], [3, 4, 0, 1] * 10]
    log_probs, (gradient, _) = _log_likelihoods(*texts), NETWORK.backpropagate(
        PARAMETERS, window, state
    )
    monkeypatch.setattr(gru, "_BLOCK", 1)
    monkeypatch.setattr(gru, "_SCORED_LANES", 2)
    shifted_params = PARAMETERS.astype(np.float32)
    NETWORK.view(shifted_params).class_biases[:] += offset
    NETWORK.view(shifted_params).unit_biases[:] += offset
    assert _log_likelihoods(*texts, parameters=shifted_params) == pytest.approx(
        log_probs, rel=1e-4
    )
    assert NETWORK.backpropagate(shifted_params, window, state)[0] == pytest.approx(
        gradient, abs=1e-3
    )


def test_buffer_allocations_do_not_grow_with_window_count(monkeypatch):
    allocations = Counter()
    original_aligned = gru._aligned

    def count_allocations(*args):
        allocations[num_windows] += 1
        return original_aligned(*args)

    monkeypatch.setattr(gru, "_aligned", count_allocations)
    monkeypatch.setattr(gru, "_SCORED_TOKENS", 8)
    for num_windows in (2, 50):
        text = [0, 1, 4, 5] * 2 * num_windows
        gru.train(NETWORK, PARAMETERS, [np.array(text)], 2, 4, 0.05)
        _log_likelihoods(text)
    assert allocations[50] == allocations[2] > 0


def test_stale_buffer_contents_do_not_affect_gradients():
    rng = np.random.default_rng(3)
    pool = gru.BufferPool(PARAMETERS.dtype)
    for num_units, steps, batch_size in [
        (6, 9, 7),
        (2, 3, 5),
        (1, 1, 1),
        (6, 12, 8),
        (3, 12, 8),
    ]:
        window = rng.integers(num_units, size=(steps + 1, batch_size))
        state = rng.random((3, batch_size))
        expected, expected_state = NETWORK.backpropagate(PARAMETERS, window, state)
        gradient, state = NETWORK.backpropagate(PARAMETERS, window, state, pool)
        assert gradient.tolist() == expected.tolist()
        for array in pool._arrays.values():
            array.fill(np.nan)
        assert state.tolist() == expected_state.tolist()


def test_training_learns_two_step_dependency():
    texts = np.array([[0, 1, 4, 2], [3, 1, 5, 2]])[
        np.random.default_rng(1).integers(2, size=8000)
    ]
    initial_params = NETWORK.initial_parameters(np.ones(6), 0)
    trained_params, tokens_read = gru.train(
        NETWORK, initial_params, [texts.ravel()], 16, 8, 0.05
    )
    p_correct, p_wrong = np.exp(
        _log_likelihoods([0, 1, 4], [0, 1, 5], parameters=trained_params)
    )
    assert tokens_read == texts.size and p_correct > 0.35 and p_wrong < 0.02


def test_scoring_uses_exact_counts_for_edge_cases_and_tokens_outside_lookup_table(
    spark,
):
    train_rows = edge_case_rows() + [(n, generate_prose(n)) for n in range(10)]
    rows = [*train_rows, (20, generate_prose(20)), (21, "Never SEEN\vthe")]
    config = TrainingConfig(units=5, lookup_tokens=20, rounds=2)
    model = train_language_model(make_documents(spark, train_rows), config)

    counts = Counter(token for _, text in train_rows for token in _tokens(text))
    total = counts.total() + len(counts) + 1
    top_tokens = model.lexicon.tokens[:5].tolist()
    rare_total = total - sum(counts[token] + 1 for token in top_tokens)
    expected = []
    for doc_id, text in rows:
        tokens = _tokens(text)
        units = model.lexicon.units[model.lexicon.look_up(pa.array(tokens))]
        [log_prob] = model.network.log_likelihoods(
            model.parameters, units, np.array([0, len(units)])
        )
        rare_score = sum(
            math.log10((counts[t] + 1) / rare_total)
            for t in tokens
            if t not in top_tokens
        )
        base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        num_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                num_known,
                base_score,
                log_prob / math.log(10) + rare_score,
            )
        )
    actual = collect_tuples(score_documents(make_documents(spark, rows), model))
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    actual_scores, expected_scores = (
        sorted(row[4] for row in side) for side in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-5)


@pytest.mark.parametrize("words", [10, 300_000])
def test_training_runs_four_epochs_regardless_of_corpus_size(spark, monkeypatch, words):
    reads = Counter()

    def count_reads(docs, lexicon, network, parameters, *_):
        reads.update(values(docs, "doc_id"))
        return parameters

    monkeypatch.setattr(language_model, "_train_round", count_reads)
    train_language_model(make_documents(spark, [(n, "a " * words) for n in range(8)]))
    assert reads == dict.fromkeys(range(8), 4)


def test_tokenizes_once_for_counting_and_once_for_all_epochs(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    docs = make_documents(spark, [(n, generate_prose(n)) for n in range(8)]).coalesce(2)
    train_language_model(docs.mapInArrow(count_reads, docs.schema))
    assert reads.value == 2 * 8


def test_whitespace_splitting_and_lowercasing_are_ascii_only():
    # The invalid UTF-8 is synthetic test data.
    texts = [
        b"",
        b" \t\r\n",
        b" A  b ",
        "É\xa0\x85\u2003".encode(),
        bytes(range(256)),
        b"z",
    ]
    tokens, offsets = language_model.tokenize(pa.array([b"left out", *texts])[1:])
    actual = [tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [[*text.lower().split(), b""] for text in texts]


def test_sums_vectors_elementwise_including_zero_runs(spark):
    vector = np.append(np.zeros(70), np.arange(31.0))

    def scale_by_row_count(batches):
        return vector * sum(map(len, batches))

    df = spark.range(5, numPartitions=2)
    assert (
        sum_over_partitions(df, scale_by_row_count, len(vector)).tolist()
        == (5 * vector).tolist()
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    model = train_language_model(make_documents(spark, []), TrainingConfig(rounds=1))
    [row] = collect_dicts(
        score_documents(make_documents(spark, [(1, "two words")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0) and row[
        "score"
    ] < 0
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = materialize_work_table(queries.language_model_scores(spark, sample_dir))
    assert_matches_sql(
        scores_df.drop("score"), load_statement("unigram_scores"), sample_dir
    )
    held_out = collect_tuples(
        scores_df.where("held_out"), "n_tokens", "base_score", "score"
    )
    token_counts, base_scores, model_scores = np.transpose(held_out)
    assert (model_scores - base_scores).sum() / token_counts.sum() > 0.15
    assert (model_scores > base_scores).mean() > 0.85
