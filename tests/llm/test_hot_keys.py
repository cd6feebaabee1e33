"""Test that a hot text, vector, host or token is salted across tasks without changing results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimloom.llm import embedding_dedup, frames, language_model, queries, url_filter
from claimloom.llm.frames import with_component_ids, materialize_work_table
from claimloom.llm.simhash import near_duplicate_groups
from claimloom.operators.joins import salted_join
from claimloom.operators.skew import ROWS_PER_TASK_SETTING
from tests.llm.corpus import make_documents, generate_prose
from tests.support import assert_same_rows, make_df, settings, collect_tuples, values

HOT_KEY_ROWS = 600


@pytest.fixture(scope="module")
def unaided_spark(spark):
    """Return a session where a few hundred rows make a key hot and auto-broadcast is disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def most_rows_of_a_task(monkeypatch):
    """Return a function giving the maximum rows per partition in the last salted join on a key."""
    joins = {}

    def salted_join_spy(left, right, key, *args, **kwargs):
        joins[key] = salted_join(left, right, key, *args, **kwargs)
        return joins[key]

    def get_max_partition_rows(key):
        with settings(joins[key].sparkSession, {"spark.sql.adaptive.enabled": False}):
            return max(Counter(values(joins[key], F.spark_partition_id())).values())

    for module in (embedding_dedup, frames, language_model, url_filter):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return get_max_partition_rows


def test_salts_join_for_duplicate_texts(unaided_spark, most_rows_of_a_task):
    rows = [(n, generate_prose(0)) for n in range(HOT_KEY_ROWS)] + [
        (HOT_KEY_ROWS, generate_prose(1))
    ]
    groups = near_duplicate_groups(make_documents(unaided_spark, rows)).drop(
        "fingerprint"
    )
    assert_same_rows(
        groups, [(n, 0) for n in range(HOT_KEY_ROWS)] + [(HOT_KEY_ROWS, HOT_KEY_ROWS)]
    )
    assert most_rows_of_a_task("fingerprint") <= HOT_KEY_ROWS / 2


def test_salts_join_for_large_connected_component(unaided_spark, most_rows_of_a_task):
    nodes = materialize_work_table(unaided_spark.range(HOT_KEY_ROWS))
    star_edges = nodes.selectExpr("id AS a", "7L AS b")
    assert_same_rows(
        with_component_ids(nodes, "id", star_edges, "id"),
        [(n, 0) for n in range(HOT_KEY_ROWS)],
    )
    assert most_rows_of_a_task("_component") <= HOT_KEY_ROWS / 2


@pytest.mark.parametrize("vector", [[1.0, 0.0], None])
def test_salts_join_for_duplicate_or_null_vectors(
    unaided_spark, most_rows_of_a_task, vector
):
    rows = [(n, vector, 1) for n in range(HOT_KEY_ROWS)] + [
        (HOT_KEY_ROWS, [1.0, -0.0], 1)
    ]
    embeddings = make_df(
        unaided_spark, "vec_id long, embedding array<float>, label int", rows
    )
    expected = [
        (n, HOT_KEY_ROWS, 0, n == 0) if vector else (n, 0, n, True)
        for n in range(HOT_KEY_ROWS + 1)
    ]
    assert_same_rows(embedding_dedup.near_duplicate_vectors(embeddings), expected)
    assert most_rows_of_a_task("digest") <= HOT_KEY_ROWS / 2


def test_salts_join_for_links_to_one_blocked_host(unaided_spark, most_rows_of_a_task):
    links = unaided_spark.range(HOT_KEY_ROWS).selectExpr(
        "string(id) AS source", "'hub' AS target"
    )
    seeds = make_df(
        unaided_spark, "host string, verdict string", [("hub", url_filter.BLOCK)]
    )
    expected = [
        ("hub", 0.0, 1.0),
        *((str(n), 0.0, 0.5 / HOT_KEY_ROWS) for n in range(HOT_KEY_ROWS)),
    ]
    assert_same_rows(url_filter.host_reputation(links, seeds, damping=0.5), expected)
    assert most_rows_of_a_task("host") <= HOT_KEY_ROWS / 2


def test_salts_join_for_hot_token_rare_in_training(unaided_spark, most_rows_of_a_task):
    config = language_model.TrainingConfig(units=2, lookup_tokens=2, rounds=1)
    training_docs = make_documents(unaided_spark, [(0, "often often often seldom")])
    model = language_model.train_language_model(training_docs, config)
    docs = make_documents(unaided_spark, [(n, "seldom") for n in range(HOT_KEY_ROWS)])
    scores = language_model.score_documents(docs, model).drop("score")
    assert_same_rows(
        scores, [(n, 2, 2, 2 * math.log10(2 / 9)) for n in range(HOT_KEY_ROWS)]
    )
    assert most_rows_of_a_task("token") <= HOT_KEY_ROWS / 2


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.embedding_groups,
        queries.quality_scores,
        queries.removed_repeats,
        queries.url_verdicts,
        queries.simhash_groups,
    ],
)
def test_large_table_plans_return_same_rows(spark, sample_dir, query):
    expected = collect_tuples(query(spark, sample_dir))
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_same_rows(query(spark, sample_dir), expected)
