-- uses: int_claim_master
SELECT
    rollup_level: grouping(insurance_vertical, claim_type_category, report_month)::INTEGER,
    insurance_vertical, claim_type_category, report_month,
    total_claims: count(*),
    avg_resolution_days: avg(ops_time_to_latest_status),
    settled_rate_pct: avg(100 * ops_reached_settled_flag),
    payout_rate_pct: avg(100 * fin_has_completed_payout_flag),
    total_payout_usd: sum(fin_total_payout_amount_usd),
    claims_stuck_14days:
        count(*) FILTER (ops_days_in_latest_step > 14 AND ops_is_terminal_status = 0)
FROM (SELECT *, date_trunc('month', reported_date)::DATE AS report_month FROM int_claim_master)
GROUP BY CUBE (insurance_vertical, claim_type_category, report_month)
HAVING total_claims > 0
