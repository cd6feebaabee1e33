"""Test sketch estimates and approximate quantiles against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from claimloom.finance.queries import approx_payout_quantiles
from claimloom.portfolio import activity
from claimloom.portfolio.queries import approx_active_claims
from claimloom.sources.tables import RAW_LOG, read_claims_and_payouts
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_claim_estimates_are_within_four_percent(spark, data_dir):
    claim_ids_by_group = defaultdict(list)
    log = collect_tuples(
        RAW_LOG.read(spark, data_dir), "claim_id", "transition_ts", "status_category"
    )
    for claim_id, ts, category in log:
        if claim_id is not None and ts is not None:
            for period in (f"{ts:%Y-%m}", f"{ts:%Y}", "all"):
                claim_ids_by_group[category and category.lower(), period].append(
                    claim_id
                )

    estimates = collect_tuples(approx_active_claims(spark, data_dir))
    assert len(estimates) == len(claim_ids_by_group)
    for category, period, transition_count, estimate in estimates:
        claim_ids = claim_ids_by_group[category, period]
        assert transition_count == len(claim_ids)
        assert abs(estimate - len(set(claim_ids))) <= 0.04 * len(set(claim_ids))


def test_estimates_are_independent_of_row_order(spark, large_sample_dir):
    log_df = RAW_LOG.read(spark, large_sample_dir)
    estimates = [
        activity.active_claims(activity.monthly_activity_sketches(df))
        for df in (log_df, log_df.repartition(7))
    ]
    assert_same_rows(*estimates)


def test_payout_quantiles_are_within_rank_error_bound(spark, data_dir):
    claims_df, payouts_df = read_claims_and_payouts(spark, data_dir)
    verticals = defaultdict(list)
    amounts = defaultdict(list)
    for reference, vertical in collect_tuples(
        claims_df, "claim_reference", "insurance_vertical"
    ):
        if reference is not None and vertical is not None:
            verticals[reference].append(vertical)
    for reference, _, ts, _, status, amount, _ in collect_tuples(payouts_df):
        if (
            ts
            and "completed" in (status or "").lower()
            and 0 < (amount or 0) < math.inf
        ):
            amounts[min(verticals[reference], default=None), ts.year].append(amount)

    groups = collect_tuples(approx_payout_quantiles(spark, data_dir))
    assert len(groups) == len(amounts)
    for vertical, year, count, min_amount, *quantiles, max_amount in groups:
        sorted_amounts = sorted(amounts[vertical, year])
        assert (count, min_amount, max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for percentile, value in zip((50, 90, 99), quantiles):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(count * percentile / 100)
                <= max_rank + tolerance
            )
