-- uses: merged_claims, agg_logs, agg_payout
SELECT
    claim_id, claim_reference, insurance_vertical,
    finding: CASE
        WHEN has_completed_payout_flag = 1
            THEN if(reached_settled_flag = 1, NULL, 'paid_not_settled')
        WHEN reached_payment_complete_flag = 1 THEN 'logged_paid_no_payout'
        WHEN reached_settled_flag = 1 THEN 'settled_no_payout'
    END,
    settled_ts: reached_settled_flag_first_ts,
    payout_attempts: ifnull(total_payout_attempts, 0),
    paid_usd: ifnull(total_payout_amount_usd, 0)
FROM merged_claims
LEFT JOIN agg_logs USING (claim_id)
LEFT JOIN agg_payout USING (claim_reference)
WHERE finding IS NOT NULL
