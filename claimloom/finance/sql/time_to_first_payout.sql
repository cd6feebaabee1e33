-- uses: merged_claims, agg_logs, agg_payout
WITH lags AS (
    SELECT
        insurance_vertical,
        start_point: unnest(['reported', 'claim_start', 'approved', 'settled', 'first_attempt']),
        days: (first_payout_ts::DATE - unnest([
            reported_date, first_transition_ts, reached_approve_flag_first_ts,
            reached_settled_flag_first_ts, first_transaction_ts
        ])::DATE)::INTEGER
    FROM merged_claims
    LEFT JOIN agg_logs USING (claim_id)
    LEFT JOIN agg_payout USING (claim_reference)
)
SELECT
    insurance_vertical, start_point,
    claims: count(*),
    paid_earlier: count(*) FILTER (days < 0),
    avg_days: avg(days),
    median_days: quantile_disc(days, 0.5),
    p90_days: quantile_disc(days, 0.9)
FROM lags
WHERE days IS NOT NULL
GROUP BY ALL
