-- Every master row paired with every step of its claim, keeping the unmatched of both sides.
-- uses: int_claim_master, fact_claim_status
SELECT
    claim_id, insurance_vertical, ops_reached_settled_flag, fin_has_completed_payout_flag,
    step_sequence, status_category, is_current_step, days_in_step
FROM int_claim_master
FULL JOIN fact_claim_status USING (claim_id)
