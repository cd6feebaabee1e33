-- uses: int_claim_master
WITH measures (insurance_vertical, documents, paid, actions, delay, steps, days) AS (
    SELECT
        insurance_vertical, ops_cnt_doc_missing_status, fin_total_payout_amount_usd,
        ops_cnt_action_required_status, ops_days_in_latest_step, ops_total_steps_count,
        ops_time_to_latest_status
    FROM int_claim_master
)
SELECT
    insurance_vertical,
    doc_friction_payout_corr: nullif(corr(documents, paid), 'NaN'),
    action_friction_delay_corr: nullif(corr(actions, delay), 'NaN'),
    steps_resolution_corr: nullif(corr(steps, days), 'NaN'),
    avg_payout_usd: avg(paid),
    avg_doc_requests: avg(documents)
FROM measures
GROUP BY 1
