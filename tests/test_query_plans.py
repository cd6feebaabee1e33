"""Regression tests for physical plan properties that refactoring can easily break."""

import re

import pytest

from claimloom.catalog import get_all_queries
from claimloom.operators.skew import ROWS_PER_TASK_SETTING
from claimloom.sources.tables import RAW_LOG
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": 1000}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **full_metadata_conf}
    ):
        yield lambda name: physical_plan(get_all_queries()[name](spark, sample_dir))


def _plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("fact_claim", 1, 0),
        ("fact_claim_status", 1, 1),
        ("fact_claim_payout", 1, 1),
        ("agg_logs", 1, 1),
        ("agg_payout", 1, 1),
        ("status_spells", 1, 1),
        ("rework_and_reopening", 1, 1),
        ("claim_status_reconciliation", 2, 1),
        ("claim_timeline", 2, 1),
    ],
)
def test_each_table_is_scanned_once_and_shuffles_are_shared(
    plan_of, name, scans, shuffles
):
    nodes = _plan_nodes(plan_of(name))
    assert nodes.count("Scan") == scans
    assert nodes.count("Exchange") <= shuffles
    assert not [
        node for node in nodes if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("fact_claim_status", 4, 4),
    ],
)
def test_hot_key_plans_stay_within_scan_and_shuffle_limits(
    spark, plan_of, name, scans, shuffles
):
    with settings(spark, {ROWS_PER_TASK_SETTING: 500}):
        nodes = _plan_nodes(plan_of(name))
    assert "Union" in nodes
    assert nodes.count("Scan") <= scans and nodes.count("Exchange") <= shuffles
    assert not [
        node for node in nodes if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]
