"""Test connected components and linked claim groups against an in-memory graph traversal."""

import random
from collections import defaultdict

from claimloom.operators.components import connected_components
from claimloom.operators.skew import ROWS_PER_TASK_SETTING
from claimloom.quality.links import linked_claim_groups
from claimloom.sources.tables import read_feeds
from tests.support import assert_same_rows, make_df, settings, collect_tuples


def _search(edges):
    """Yield each connected component as a set of nodes, using depth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            node = stack.pop()
            component.add(node)
            stack.extend(neighbours.pop(node, ()))
        yield frozenset(component)


def _expected_groups(feeds):
    claim_keys = [
        row
        for df in feeds[:2]
        for row in collect_tuples(df, "claim_id", "claim_reference")
    ]
    payment_keys = collect_tuples(feeds.payouts, "payment_reference", "claim_reference")
    edges = [(("claim", claim), ("claim", claim)) for claim, _ in claim_keys]
    edges += [
        (("claim", claim), ("reference", reference)) for claim, reference in claim_keys
    ]
    edges += [
        (("payment", payment), ("reference", reference))
        for payment, reference in payment_keys
    ]
    for component in _search((a, b) for a, b in edges if None not in (a[1], b[1])):
        claims = [value for node_type, value in component if node_type == "claim"]
        reference_count = sum(node_type == "reference" for node_type, _ in component)
        yield from (
            (claim, min(claims), len(claims), reference_count) for claim in claims
        )


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(8)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(200)] * 2
    edges += [tuple(f"n{n}" for n in rng.sample(range(150), 2)) for _ in range(90)]
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        components_df = connected_components(
            make_df(spark, "a string, b string", edges)
        )
    assert components_df.columns == ["node", "component"]
    labels = collect_tuples(components_df, "node", "component")

    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(_search(edges))
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_linked_groups_on_edge_case_data(either_spark, awkward_dir):
    feeds = read_feeds(either_spark, awkward_dir)
    assert_same_rows(linked_claim_groups(feeds), _expected_groups(feeds))


def test_linked_groups_on_realistic_data(spark, sample_dir):
    feeds = read_feeds(spark, sample_dir)
    assert_same_rows(linked_claim_groups(feeds), _expected_groups(feeds))


def test_same_value_in_different_key_types_does_not_link_claims(make_feeds):
    claims = [("x", None, "quote"), ("a", "x", "quote"), ("b", "y", "quote")]
    feeds = make_feeds(claims, payouts=[("y", "quote", None, "x")])
    expected = [("x", "x", 1, 0), ("a", "a", 1, 1), ("b", "b", 1, 1)]
    assert_same_rows(linked_claim_groups(feeds), expected)
