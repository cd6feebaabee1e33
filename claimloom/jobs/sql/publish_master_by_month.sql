-- uses: int_claim_master
SELECT
    report_month: ifnull(strftime(reported_date, '%Y-%m'), 'unknown'),
    master_rows: count(*),
    claims: count(DISTINCT claim_id),
    open_rows: count(*) FILTER (ops_is_terminal_status = 0),
    total_payout_usd: sum(fin_total_payout_amount_usd)
FROM int_claim_master
GROUP BY 1
