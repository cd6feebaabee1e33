-- uses: master_steps
SELECT
    insurance_vertical, status_category, is_current_step,
    avg_days_in_status: avg(days_in_step),
    median_days_in_status: quantile_disc(days_in_step, 0.5),
    p95_days_in_status: quantile_disc(days_in_step, 0.95),
    claims_in_status: count(DISTINCT claim_id),
    payout_completion_rate_pct:
        count(DISTINCT claim_id) FILTER (fin_has_completed_payout_flag = 1)
        / nullif(10 * claims_in_status, 0)
FROM master_steps
WHERE ops_reached_settled_flag IS NOT NULL
GROUP BY 1, 2, 3
