-- uses: claim_master_one_row
WITH bands AS (
    SELECT
        insurance_vertical,
        doc_band: ['0', '1', '2', '3+'][least(ops_cnt_doc_missing_status, 3) + 1],
        claims: count(*),
        avg_resolution_days: avg(ops_time_to_latest_status),
        median_resolution_days: quantile_disc(ops_time_to_latest_status, 0.5),
        p90_resolution_days: quantile_disc(ops_time_to_latest_status, 0.9),
        settled_rate_pct: avg(100 * ops_reached_settled_flag),
        avg_payout_usd: avg(fin_total_payout_amount_usd)
    FROM claim_master_one_row
    WHERE ops_time_to_latest_status IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (settled_rate_pct, avg_payout_usd),
    extra_median_days: median_resolution_days
        - min(median_resolution_days) FILTER (doc_band = '0')
            OVER (PARTITION BY insurance_vertical),
    settled_rate_pct, avg_payout_usd
FROM bands
