"""Tests for workflow analyses that cannot be expressed in SQL: Markov chains, process discovery."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from claimloom.functions.statuses import TERMINAL_CATEGORIES
from claimloom.operators.chains import compute_expected_rewards
from claimloom.plans.facts import fact_claim_status
from claimloom.sources.tables import read_claims_and_log
from claimloom.workflow import discovery, outcomes, queries
from tests.rows import claim, step
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    collect_dicts,
    collect_tuples,
)

LINK_SCHEMA = (
    "chain string, state string, target string, is_reward boolean, weight double"
)


def _observed_transitions(claims_df, log_df, decided_only):
    """Return (source, target, days) transitions by vertical, up to each claim's first decision."""
    verticals_by_claim = defaultdict(set)
    for claim_id, vertical in collect_tuples(
        claims_df, "claim_id", "insurance_vertical"
    ):
        verticals_by_claim[claim_id] |= {vertical} - {None}
    traces = defaultdict(list)
    steps_df = fact_claim_status(log_df).orderBy("step_sequence")
    for row in collect_tuples(steps_df, "claim_id", "status_category", "transition_ts"):
        trace = traces[row[0]]
        if None not in row and not (trace and trace[-1][0] in TERMINAL_CATEGORIES):
            trace.append((row[1].lower(), row[2].date()))
    transitions = defaultdict(list)
    for claim_id, trace in traces.items():
        for (source, source_date), (target, target_date) in pairwise(trace):
            if trace[-1][0] in TERMINAL_CATEGORIES or not decided_only:
                vertical = min(verticals_by_claim[claim_id], default=None)
                transitions[vertical].append(
                    (source, target, (target_date - source_date).days)
                )
    return transitions


def _reference_expected_rewards(transitions, reward_fn):
    """Compute each state's expected reward over up to 2^20 transitions by repeated squaring."""
    states = sorted({state for transition in transitions for state in transition[:2]})
    probs = np.zeros((len(states), len(states)))
    rewards = np.zeros(len(states))
    for source, target, days in transitions:
        weight = 1 / sum(transition[0] == source for transition in transitions)
        probs[states.index(source), states.index(target)] += weight
        rewards[states.index(source)] += weight * reward_fn(target, days)
    for _ in range(20):
        rewards = rewards + probs @ rewards
        probs = probs @ probs
    return dict(zip(states, map(float, rewards)))


def test_outcome_probabilities_match_reference(spark, either_spark, awkward_dir):
    observed = _observed_transitions(
        *read_claims_and_log(spark, awkward_dir), decided_only=False
    )
    expected = [
        (vertical, state, outcome, prob)
        for vertical, transitions in observed.items()
        for outcome in TERMINAL_CATEGORIES
        for state, prob in _reference_expected_rewards(
            transitions, lambda target, _: target == outcome
        ).items()
        if prob > 0
    ]
    assert expected
    assert_same_rows(queries.outcome_probabilities(either_spark, awkward_dir), expected)


def test_expected_remaining_work_matches_reference(spark, either_spark, awkward_dir):
    observed = _observed_transitions(
        *read_claims_and_log(spark, awkward_dir), decided_only=True
    )
    expected = []
    for vertical, transitions in observed.items():
        steps = _reference_expected_rewards(transitions, lambda target, days: 1)
        days = _reference_expected_rewards(transitions, lambda target, days: days)
        sources = [source for source, _, _ in transitions]
        expected += [
            (vertical, s, sources.count(s), steps[s], days[s]) for s in set(sources)
        ]
    assert expected
    assert_same_rows(
        queries.expected_remaining_work(either_spark, awkward_dir), expected
    )


def test_cycle_without_exit_has_no_outcome(make_feeds):
    traces = {1: ["Submitted", "Closed"], 2: ["Submitted", "A", "B", "A"]}
    log = [
        step(n, f"2024-01-0{day}", category)
        for n in traces
        for day, category in enumerate(traces[n], 1)
    ]
    result_df = outcomes.outcome_probabilities(*make_feeds(log=log)[:2])
    assert_same_rows(result_df, [(None, "submitted", "closed", 0.5)])


@pytest.mark.parametrize("core_states", [10, 1])
def test_expected_rewards_are_unchanged_when_chain_exceeds_single_task_limit(
    spark, core_states
):
    edges = [
        (None, "a", "b", False, 0.5),
        (None, "a", "won", True, 0.25),
        (None, "b", "b", False, 0.999),
        (None, "b", "won", True, 0.001),
        (None, "trap", "trap", False, 1.0),
        ("other", "a", "lost", True, 1.0),
    ]
    rewards_df = compute_expected_rewards(
        make_df(spark, LINK_SCHEMA, edges), "chain", core_states
    )
    expected = [
        (None, "a", "won", 0.75),
        (None, "b", "won", 1.0),
        ("other", "a", "lost", 1.0),
    ]
    assert_same_rows(rewards_df, expected)


def test_large_chain_with_low_exit_probability_is_solved_exactly(spark):
    edges = [("big", "a", "b", False, 1.0), ("big", "b", "a", False, 0.999)]
    for n in range(2500):
        edges.append(("big", "b", f"rare {n}", False, 0.001 / 2500))
        edges.append(("big", f"rare {n}", "won", True, 0.25))
        edges.append(("big", f"rare {n}", "a", False, 0.5))
    small_chain_edge = ("small", "a", "won", True, 1.0)
    rewards_df = compute_expected_rewards(
        make_df(spark, LINK_SCHEMA, [*edges, small_chain_edge]), "chain"
    )
    expected = [("big", state, "won", 0.5) for state in {edge[1] for edge in edges}]
    assert_same_rows(rewards_df, [*expected, ("small", "a", "won", 1.0)])


@pytest.fixture(scope="module")
def planted_moves(make_feeds):
    """Synthetic transition counts: claim 0 skips assessment and claim 1 repeats X > Y 100 times."""
    prefix = ["Submitted", "Assessed"]
    traces = [["Submitted", "Settled"], prefix + ["X", "Y"] * 100]
    traces += [[*prefix, "Settled"]] * 120 + [[*prefix, " assessed", "Declined"]] * 50
    traces += [[*prefix, "Action Required", "Assessed", "Settled"]] * 30
    log = [
        step(claim_number, f"2024-01-01 {minute // 60:02}:{minute % 60:02}", category)
        for claim_number, trace in enumerate(traces)
        for minute, category in enumerate(trace)
    ]
    claims, log, _ = make_feeds(
        [claim(claim_number) for claim_number in range(len(traces))], log
    )
    return discovery.count_claim_transitions(claims, log)


def test_discovery_recovers_synthetic_workflow(planted_moves):
    model_df = discovery.discover_workflow(planted_moves).where("role != 'noise'")
    assert set(collect_tuples(model_df, "from_category", "to_category", "role")) == {
        (discovery.START, "submitted", "sequence"),
        ("submitted", "assessed", "sequence"),
        ("assessed", "settled", "choice"),
        ("assessed", "declined", "choice"),
        ("assessed", "action required", "choice"),
        ("action required", "assessed", "loop"),
    }


def test_only_nonconforming_claims_have_positive_deviation(planted_moves):
    scores_df = discovery.score_conformance(
        planted_moves, discovery.discover_workflow(planted_moves)
    )
    deviating_claims = collect_by_key(scores_df.where("deviation > 0"), "claim_id")
    assert set(deviating_claims) == {"C0", "C1"}
    assert deviating_claims["C0"]["deviation"] == 0.5
    assert deviating_claims["C0"]["rarest_deviation"] == "submitted > settled"
    assert deviating_claims["C1"]["deviating_moves"] == 200


def test_conformance_is_independent_of_partitioning(spark, cramped_spark, awkward_dir):
    scores_df = queries.workflow_model_discovery(spark, awkward_dir)
    assert all(
        0 <= row["deviation"] <= 1 and row["surprise_bits"] >= 0
        for row in collect_dicts(scores_df)
    )
    assert_same_rows(
        queries.workflow_model_discovery(cramped_spark, awkward_dir), scores_df
    )
