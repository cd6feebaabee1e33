"""Check URL rules against SQL, and score propagation against the exact linear system solution."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm import queries
from claimloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    host_exposure,
    extract_host_links,
    host_reputation,
    classify_pages,
)
from claimloom.sql_checks import load_statement
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    collect_tuples,
)

SEED_SCHEMA = "host string, verdict string"


def _make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def _html_with_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_applies_and_edge_case_urls_are_unmatched(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/#://org/fr/": ("net", "/", "net/", BLOCK),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://É.net?/x": ("É.net", "", None, ALLOW),
        "http://b.net:80/": ("b.net:80", "/", None, ALLOW),
        **dict.fromkeys([None, "", "example.net/en/"], ("", "", None, ALLOW)),
    }
    pages = _make_pages(spark, [(None, url, "<a " * 20_000) for url in cases] * 2)
    classified_df = classify_pages(pages, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, [*cases.values()] * 2)


def test_only_links_to_other_hosts_are_edges(spark):
    html = """<A class=x HREF='//B.test'>b</A> <a href=http://c.test?x> <a href="/own">
        <img src="http://image.test/"> <a data-href="http://data.test/"> <a href="mailto:x">"""
    rows = [
        (1, "http://a.test/", html + _html_with_links("a.test", "b.test")),
        (2, None, html),
        (3,),
    ]
    assert_same_rows(
        extract_host_links(_make_pages(spark, rows)),
        [("a.test", "b.test"), ("a.test", "c.test")],
    )


def test_scores_solve_the_pagerank_equations(spark):
    adjacency = (np.random.default_rng(0).random((12, 12)) < 0.25) & ~np.eye(
        12, dtype=bool
    )
    links = make_df(
        spark,
        "source string, target string",
        np.argwhere(adjacency).astype(str).tolist(),
    )
    seeds = make_df(
        spark, SEED_SCHEMA, [("0", ALLOW), ("0", ALLOW), ("1", BLOCK), (None, BLOCK)]
    )
    actual = np.zeros((2, 12))
    for host, *scores in collect_tuples(
        host_reputation(links, seeds, damping=0.3, tolerance=1e-3)
    ):
        actual[:, int(host)] = scores
    for seed, edges in enumerate([adjacency, adjacency.T]):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(12) - 0.3 * transitions.T, np.eye(12)[seed])
        assert actual[seed] == pytest.approx(expected, abs=1e-3)


def test_exposure_is_the_damped_mean_over_the_linked_hosts(spark):
    adjacency = (np.random.default_rng(0).random((12, 12)) < 0.25) & ~np.eye(
        12, dtype=bool
    )
    links = make_df(
        spark,
        "source string, target string",
        np.argwhere(adjacency).astype(str).tolist(),
    )
    seeds = make_df(
        spark, SEED_SCHEMA, [("0", ALLOW), ("3", BLOCK), ("3", BLOCK), (None, BLOCK)]
    )
    actual = dict(collect_tuples(host_exposure(links, seeds, damping=0.5)))
    transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    transitions[3] = 0
    expected = np.linalg.solve(np.eye(12) - 0.5 * transitions, np.eye(12)[3])
    assert len(actual) > 6
    assert [actual.get(str(host), 0) for host in range(12)] == pytest.approx(
        expected, abs=1e-3
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    sites = {
        "spam.net": (_html_with_links("victim.test"), BLOCK),
        "victim.test": (None, ALLOW),
        "farm.test": (_html_with_links("spam.net"), BLOCK),
        "feeder.test": (_html_with_links("farm.test"), BLOCK),
        "news.test": (_html_with_links("spam.net"), ALLOW),
        "library.test": (_html_with_links("news.test"), ALLOW),
    }
    pages = _make_pages(
        spark, [(1, f"http://{host}/", html) for host, (html, _) in sites.items()]
    )
    seeds = make_df(spark, SEED_SCHEMA, [("Library.test", ALLOW)])
    classified_df = classify_pages(pages, queries.URL_RULES, seeds).select(
        "host", "verdict"
    )
    assert_same_rows(
        classified_df, [(host, verdict) for host, (_, verdict) in sites.items()]
    )


def test_scores_propagate_through_wide_fan_out_and_fan_in(spark):
    doorway_hosts, branch_hosts = (
        [f"{prefix}{n}.test" for n in range(1000)] for prefix in ("door", "branch")
    )
    sites = {
        "spam.net": None,
        **dict.fromkeys(doorway_hosts, _html_with_links("spam.net")),
        "feeder.test": _html_with_links(*doorway_hosts),
        "library.test": _html_with_links(*branch_hosts),
        **dict.fromkeys(branch_hosts, _html_with_links("archive.test")),
        "archive.test": None,
    }
    pages = _make_pages(
        spark, [(1, f"http://{host}/", html) for host, html in sites.items()]
    )
    classified_df = classify_pages(
        pages, queries.URL_RULES, make_df(spark, SEED_SCHEMA, [("library.test", ALLOW)])
    )
    fan_in_df = classified_df.where(F.col("host").isin("feeder.test", "archive.test"))
    expected = [
        ("feeder.test", BLOCK, 0.0, 0.85**2),
        ("archive.test", ALLOW, 0.85**2, 0.0),
    ]
    assert_same_rows(fan_in_df.select("host", "verdict", "trust", "distrust"), expected)


def test_total_error_is_within_tolerance_on_cyclic_graph(spark):
    links = make_df(spark, "source string, target string", [("a", "b"), ("b", "a")])
    scores_df = host_reputation(
        links, make_df(spark, SEED_SCHEMA, [("a", BLOCK)]), damping=0.7, tolerance=0.3
    )
    assert 0 <= 1 / (1 - 0.7) - scores_df.agg(F.sum("distrust")).first()[0] <= 0.3


@pytest.mark.parametrize("size", [4, 1000])
def test_blocks_link_farms_of_any_size_but_allows_incidental_spam_link(spark, size):
    sites = {
        "spam.net": (None, BLOCK),
        **{f"farm{n}.test": (_html_with_links("spam.net"), BLOCK) for n in range(size)},
        "feeder.test": (_html_with_links("farm0.test"), BLOCK),
        "forum.test": (
            _html_with_links("spam.net", *(f"shop{n}.test" for n in range(9))),
            ALLOW,
        ),
    }
    pages = _make_pages(
        spark, [(1, f"http://{host}/", html) for host, (html, _) in sites.items()]
    )
    classified_df = classify_pages(pages, queries.URL_RULES).select("host", "verdict")
    assert_same_rows(
        classified_df, [(host, verdict) for host, (_, verdict) in sites.items()]
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_pages(_make_pages(spark, []), []).collect() == []


def test_sample_rule_verdicts_match_sql_without_python_udfs(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_matches_sql(
        rule_verdicts_df.drop("trust", "distrust"),
        load_statement("ruled_urls"),
        sample_dir,
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(classified_df))
