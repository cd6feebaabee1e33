"""Check the quality classifier's components against their definitions, and its held-out accuracy."""

import zlib

import numpy as np
import pytest

from claimloom.llm import quality, queries
from claimloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import make_df, physical_plan, collect_dicts, collect_tuples, values

LABEL_SCHEMA = "doc_id long, quality int"


def _make_low_quality_text(seed):
    """Generate prose and corrupt it in one of three ways, selected by ``seed``."""
    words = generate_prose(seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][seed % 3]


def test_computes_statistics_for_short_text():
    stats = dict(zip(STATISTICS, compute_text_statistics(b"Go go go!\nGo go go!\n")))
    assert (stats["capitals"], stats["exclamations"], stats["spaces"]) == (
        0.1,
        0.1,
        0.2,
    )
    assert (stats["distinct_words"], stats["doubled_words"]) == (1 / 3, 1 / 3)
    assert (stats["repeated_word_pairs"], stats["repeated_lines"]) == (1 / 3, 0.5)
    assert not compute_text_statistics(b"").any()


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = quality.FourierMap(rng.normal(size=(3, 5000)))(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 5, 30)
    sums = rng.binomial(counts, np.linspace(0, 1, 30))

    def mean(start, stop):
        return sums[start:stop].sum() / counts[start:stop].sum()

    expected = [
        max(min(mean(a, b) for b in range(n + 1, 31)) for a in range(n + 1))
        for n in range(30)
    ]
    assert quality.isotonic_fit(sums, counts) == pytest.approx(expected)


def test_filters_out_low_quality_text_despite_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_prose(n) if n % 2 else _make_low_quality_text(n))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(90)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (900, 0),
        (900, 1),
    ]
    docs = make_documents(spark, rows + edge_case_rows())
    model = quality.fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))

    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    assert set(values(filtered_df.where("doc_id < 120"), "doc_id")) == set(
        range(1, 120, 2)
    )
    scores = dict(
        collect_tuples(docs.select("text", quality.quality_score("text", model)))
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])


def test_scores_default_to_one_half_without_training_data(spark):
    model = quality.fit_quality_model(
        make_documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert set(
        values(
            make_documents(spark, edge_case_rows()),
            quality.quality_score("text", model),
        )
    ) == {0.5}
    assert quality.filter_by_quality(make_documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    labels = dict(
        collect_tuples(
            queries.read_table(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    rows = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    train_ids = set(values(queries.training_labels(spark, sample_dir), "doc_id"))
    assert train_ids == set(labels) - {row["doc_id"] for row in eval_rows}
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.98
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in eval_rows])
        <= 0.02
    )
