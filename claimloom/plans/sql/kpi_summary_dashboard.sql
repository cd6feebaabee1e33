-- uses: int_claim_master
SELECT
    report_type: 'Summary',
    insurance_vertical,
    total_claims: count(*),
    avg_resolution_days: round(avg(10 * ops_time_to_latest_status)) / 10,
    avg_workflow_steps: round(avg(10 * ops_total_steps_count)) / 10,
    settled_rate_pct: round(avg(1000 * ops_reached_settled_flag)) / 10,
    payout_rate_pct: round(avg(1000 * fin_has_completed_payout_flag)) / 10,
    total_payout_usd: round(round(sum(fin_total_payout_amount_usd), 2)),
    avg_days_current_status: round(avg(10 * ops_days_in_latest_step)) / 10,
    avg_doc_friction: round(avg(10 * ops_cnt_doc_missing_status)) / 10,
    claims_stuck_14days:
        count(*) FILTER (ops_days_in_latest_step > 14 AND ops_is_terminal_status = 0)
FROM int_claim_master
GROUP BY insurance_vertical
