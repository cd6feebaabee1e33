"""Evaluate models on an out-of-time holdout set or on synthetic data with injected patterns."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from claimloom.functions.dates import REPORTING_DATE
from claimloom.functions.statuses import TERMINAL_CATEGORIES
from claimloom.models import anomalies, intake, queries, root_causes, segments
from claimloom.plans.claims import merge_claim_records, with_payout_totals
from claimloom.plans.facts import fact_claim_status
from claimloom.sources.tables import read_feeds
from claimloom.workflow.histories import claim_lifetimes
from tests.rows import claim, payout, step
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_by_key,
    make_df,
    collect_dicts,
    collect_tuples,
    values,
)


def _labels_and_predictions(scores_df):
    """Assert that all predictions are finite, then return labels and predictions for labelled rows."""
    scores_pdf = scores_df.toPandas().iloc[:, -2:]
    assert np.isfinite(scores_pdf.iloc[:, 1]).all()
    scores_pdf = scores_pdf.dropna()
    return scores_pdf.iloc[:, 0], scores_pdf.iloc[:, 1]


def _roc_auc(labels, predictions):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (predictions.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def _claims_before_split(claims_df):
    return merge_claim_records(claims_df).where(
        f"reported_date < DATE '{queries.SPLIT_DAY}'"
    )


@pytest.mark.parametrize(
    ("model", "least_auc", "greatest_bias"),
    [(queries.settlement_model, 0.64, 0.08), (queries.stall_risk_model, 0.75, 0.03)],
)
def test_classifiers_meet_auc_and_bias_thresholds_on_holdout(
    spark, large_sample_dir, tmp_path, model, least_auc, greatest_bias
):
    labels, probabilities = _labels_and_predictions(
        model(spark, large_sample_dir, str(tmp_path))
    )
    assert probabilities.between(0, 1).all()
    assert _roc_auc(labels, probabilities) >= least_auc
    assert abs(probabilities.mean() - labels.mean()) <= greatest_bias
    metrics_df = spark.read.parquet(f"{tmp_path}/{model.__name__}/quality")
    expected = (
        len(labels),
        _roc_auc(labels, probabilities),
        probabilities.mean(),
        labels.mean(),
    )
    assert collect_tuples(metrics_df) == [pytest.approx(expected)]


def test_resolution_days_model_beats_median_baseline(spark, large_sample_dir):
    claims_df, log_df, _ = read_feeds(spark, large_sample_dir)
    train_df = (
        claim_lifetimes(log_df)
        .dropna()
        .join(_claims_before_split(claims_df), "claim_id")
    )
    spans = collect_tuples(train_df, "opened_ts", "resolved_ts")
    median = np.median(
        [(resolved.date() - opened.date()).days for opened, resolved in spans]
    )

    actual, predicted = _labels_and_predictions(
        queries.resolution_days_model(spark, large_sample_dir)
    )
    assert (predicted >= 0).all()
    assert (actual - predicted).abs().mean() <= 0.97 * (actual - median).abs().mean()


def test_payout_amount_model_beats_geometric_mean_baseline(spark, large_sample_dir):
    claims_df, _, payouts_df = read_feeds(spark, large_sample_dir)
    train_df = with_payout_totals(
        _claims_before_split(claims_df), claims_df, payouts_df
    )
    train_amounts = values(
        train_df.where("total_payout_amount_usd > 0.005"), "total_payout_amount_usd"
    )

    actual, predicted = map(
        np.log,
        _labels_and_predictions(queries.payout_amount_model(spark, large_sample_dir)),
    )
    assert (actual - predicted).abs().mean() <= 0.65 * (
        actual - np.log(train_amounts).mean()
    ).abs().mean()


def test_holdout_labels_do_not_leak_into_training(make_feeds, tmp_path):
    train_claims = [
        claim(n, "Motor" if n % 2 else "Home", reported="2023-06-01") for n in range(40)
    ]
    train_log = [
        step(n, "2023-07-01", "Settled" if n % 2 else "Declined") for n in range(40)
    ]
    unseen_claim = claim(103, None, loss=None, cover=(None, None), kind="never seen")
    holdout_claims = [
        claim(100),
        claim(101),
        claim(102, "Home"),
        unseen_claim,
        claim(104, reported=None),
    ]

    def predict_probabilities(outcome):
        claims_df, log_df, _ = make_feeds(
            train_claims + holdout_claims,
            [*train_log, step(100, "2024-02-01", outcome)],
        )
        scores_df = intake.settlement_model(
            claims_df, log_df, queries.SPLIT_DAY, str(tmp_path)
        )
        return dict(collect_tuples(scores_df, "claim_id", "settle_probability"))

    probabilities = predict_probabilities("Settled")
    assert probabilities == pytest.approx(predict_probabilities("Declined"))
    assert set(probabilities) == {"C100", "C101", "C102", "C103"}
    assert (
        probabilities["C100"]
        == probabilities["C101"]
        > probabilities["C103"]
        > probabilities["C102"]
    )

    new_claims_df = make_feeds([claim(200)]).claims
    new_scores_df = intake.score_new_claims(
        new_claims_df, intake.SETTLEMENT, str(tmp_path)
    )
    assert_same_rows(new_scores_df, [("C200", probabilities["C100"])])


def test_stall_risk_model_scores_and_labels_all_open_holdout_steps(
    cramped_spark, awkward_dir
):
    log_df = read_feeds(cramped_spark, awkward_dir).log
    steps = {
        (s["claim_id"], s["step_sequence"]): s
        for s in collect_dicts(fact_claim_status(log_df))
    }
    expected = []
    for (claim_id, sequence), row in steps.items():
        ts = row["transition_ts"]
        next_step = steps.get((claim_id, sequence + 1))
        is_open = (row["status_category"] or "").lower() not in TERMINAL_CATEGORIES
        if claim_id is not None and ts and ts.date() >= queries.SPLIT_DAY and is_open:
            end_date = (
                next_step["transition_ts"].date() if next_step else REPORTING_DATE
            )
            label = 1 if (end_date - ts.date()).days > 14 else 0 if next_step else None
            expected.append((claim_id, sequence, label))

    scores_df = queries.stall_risk_model(cramped_spark, awkward_dir)
    assert_same_rows(scores_df.drop("stall_probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in values(scores_df, "stall_probability")
    )


def test_segments_are_compact_and_ordered_by_duration(spark, sample_dir, tmp_path):
    claims_pdf = queries.claim_handling_segments(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    log_features = np.log1p(claims_pdf[list(segments.MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(claims_pdf["segment"]).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(claims_pdf)), claims_pdf["segment"] - 1
    ]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert claims_pdf.groupby("segment")["span_days"].mean().is_monotonic_increasing
    assert assigned_sq_distances.sum() <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    saved_centroids_df = spark.read.parquet(
        f"{tmp_path}/handling_segments/centres"
    ).orderBy("segment")
    assert np.allclose(values(saved_centroids_df, "centre"), centroids, atol=0.05)


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_imbalanced_data_produces_no_empty_segments(
    make_feeds, tmp_path, distinct_points
):
    step_counts = [1] * 3000 + list(range(2, distinct_points + 1))
    log = [
        step(n, "2024-01-01")
        for n, count in enumerate(step_counts)
        for _ in range(count)
    ]
    segments_df = segments.claim_handling_segments(
        make_feeds(log=log).log, str(tmp_path)
    )
    assert set(values(segments_df, "segment")) == set(
        range(1, min(distinct_points, 5) + 1)
    )
    assert len(set(collect_tuples(segments_df, "steps", "segment"))) == distinct_points


def test_injected_stall_root_cause_ranks_first(make_feeds):
    rng, claims, log = random.Random(6), [], []
    for number in range(900):
        product = rng.choice(["Motor", "Home", "Pet"]), rng.choice(
            ["Theft", "Flood", "Fire"]
        )
        is_stuck = rng.random() < (0.9 if product == ("Home", "Flood") else 0.1)
        claims.append(claim(number, product[0], kind=product[1]))
        closing_step = step(
            number, "2024-03-01" if is_stuck else "2024-01-12", "Closed"
        )
        log += [step(number, "2024-01-10"), closing_step]

    feeds = make_feeds(claims, log)
    top_cause, *other_causes = collect_dicts(
        root_causes.bottleneck_root_causes(*feeds[:2], REPORTING_DATE)
    )
    assert top_cause["conditions"] == "vertical = home and claim_type = flood"
    assert (
        top_cause["claims"]
        == Counter((row[3], row[5]) for row in claims)["Home", "Flood"]
    )
    assert {cause["conditions"] for cause in other_causes} == {
        "vertical = home",
        "claim_type = flood",
    }


@pytest.mark.parametrize("stalls_first", [True, False])
def test_stalls_are_not_attributed_to_later_steps(run, stalls_first):
    log = []
    for number in range(300):
        second_status, days = "Processing", ("01-11", "01-12")
        if number % 5 == 0:
            second_status = "Withdrawn" if stalls_first else "Held"
            days = ("03-01",) if stalls_first else ("01-11", "03-01")
        log.append(step(number, "2024-01-10", "Submitted"))
        log += [
            step(number, f"2024-{day}", status)
            for day, status in zip(days, (second_status, "Closed"))
        ]
    causes_df = run(
        queries.bottleneck_root_causes, [claim(number) for number in range(300)], log
    )
    expected = [] if stalls_first else [("second_step = held", 2, 5.0)]
    assert collect_tuples(causes_df, "conditions", "from_step", "lift") == expected


def test_routing_root_causes_detects_stalling_team_assessor_pair(run):
    routing = [
        (n, f"C{n}", "Web", f"Team {n % 3}", f"Firm {n % 4}") for n in range(600)
    ]
    log = [step(n, "2024-01-10") for n in range(600)]
    log += [step(n, "2024-01-12", "Closed") for n in range(600) if n % 12]
    top_cause = run(queries.routing_root_causes, log=log, routing=routing).first()
    assert (top_cause.conditions, top_cause.stuck_claims) == (
        "team = team 0 and assessor = firm 0",
        50,
    )


def test_fraud_review_yield_uses_latest_conclusive_review_per_claim(spark):
    score_rows = [(f"C{n}", 9.0 - n, n) for n in range(1, 5)]
    scores_df = make_df(
        spark, "claim_id string, score double, review_rank long", score_rows
    )
    outcomes = [
        ("C1", "Cleared"),
        ("C1", " FRAUD"),
        ("C1", "Inconclusive"),
        ("C2", "Cleared"),
    ]
    review_rows = [
        (n, parse_utc(f"2024-01-0{n}"), *outcome)
        for n, outcome in enumerate(outcomes, 1)
    ]
    schema = "review_id long, reviewed_at timestamp, claim_id string, outcome string"
    reviews_df = make_df(spark, schema, review_rows)
    expected = [(1, 7.0, 2, 2, 1, 0.5), (2, 5.0, 2, 0, 0, None)]
    assert_same_rows(
        anomalies.fraud_review_yield(scores_df, reviews_df, bands=2), expected
    )


def test_intake_forecast_beats_trailing_year_mean_baseline(
    spark, large_sample_dir, tmp_path
):
    forecast_df = queries.claim_intake_forecast(spark, large_sample_dir, str(tmp_path))
    [metrics] = collect_dicts(
        spark.read.parquet(f"{tmp_path}/claim_intake_forecast/quality")
    )
    assert metrics["squared_error"] <= 0.65 * metrics["baseline_squared_error"]
    totals_df = forecast_df.groupBy("insurance_vertical").sum(
        "actual_claims", "predicted_claims"
    )
    for _, actual, predicted in collect_tuples(totals_df):
        assert actual < 300 or predicted == pytest.approx(actual, rel=0.3)


@pytest.mark.parametrize(
    "days", [["2024-09-30"], ["2020-01-01"], ["2023-01-01", "2024-09-02"]]
)
def test_forecast_from_sparse_history_is_finite_and_independent_of_holdout(run, days):
    claims = [claim(number, reported=reported) for number, reported in enumerate(days)]
    holdout_claims = [
        claim(8, reported="2024-10-01"),
        claim(9, "Pet", reported="2024-10-01"),
    ]
    before_df, after_df = (
        run(queries.claim_intake_forecast, rows)
        for rows in (claims, claims + holdout_claims)
    )
    assert_same_rows(before_df.drop("actual_claims"), after_df.drop("actual_claims"))
    assert sum(values(after_df, "actual_claims")) == 1
    assert [
        0 <= predicted <= 1 for predicted in values(after_df, "predicted_claims")
    ] == [True] * 92


def test_injected_anomalies_rank_first_with_reason_codes(make_feeds):
    rng = random.Random(7)
    claims = []
    log = []
    payouts = []
    for number in range(300):
        products = (
            [("Pet", 20_000)] if number == 0 else [("Pet", 200), ("Home", 20_000)]
        )
        vertical, base_amount = rng.choice(products)
        decision_date = str(date(2024, 1, 20) + timedelta(days=rng.randrange(10)))
        claims.append(claim(number, vertical, cover=("2023-01-01", "2024-12-31")))
        outcome = "Declined" if number == 1 else "Settled"
        log += [step(number, "2024-01-10"), step(number, decision_date, outcome)]
        payouts.append(
            payout(
                number, decision_date, amount=base_amount * math.exp(rng.gauss(0, 0.3))
            )
        )

    ranked_df = anomalies.suspicious_claim_scores(make_feeds(claims, log, payouts))
    top_reasons = dict(
        collect_tuples(ranked_df.where("review_rank <= 2"), "claim_id", "reasons")
    )
    assert top_reasons == {"C0": "amount_for_product", "C1": "paid_without_settlement"}


def test_anomaly_scores_cover_all_edge_case_claims(spark, cramped_spark, awkward_dir):
    ranked_df = queries.suspicious_claim_scores(cramped_spark, awkward_dir)
    scores = collect_by_key(ranked_df, "claim_id")
    assert set(scores) == set(
        values(read_feeds(spark, awkward_dir).claims, "claim_id")
    ) - {None}
    for row in scores.values():
        assert row["review_rank"] == 1 + sum(
            s["score"] > row["score"] for s in scores.values()
        )
    assert_same_rows(ranked_df, queries.suspicious_claim_scores(spark, awkward_dir))
