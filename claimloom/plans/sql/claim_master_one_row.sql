-- The master row that pairs a claim's greatest record with its very last step.
-- uses: int_claim_master, greatest_claims, fact_claim_status
SELECT DISTINCT master.*
FROM int_claim_master AS master
JOIN greatest_claims AS record USING (claim_id)
LEFT JOIN fact_claim_status AS step
    ON step.claim_id = master.claim_id
    AND step.step_sequence = master.ops_total_steps_count
    AND step.is_current_step
WHERE row(
    master.claim_reference, master.quote_id, master.insurance_vertical, master.claim_status,
    master.claim_type_category, master.reported_date, master.loss_date, master.policy_start_date,
    master.policy_end_date, ops_latest_status_category, ops_latest_status_label,
    ops_days_in_latest_step
) IS NOT DISTINCT FROM row(
    record.claim_reference, record.quote_id, record.insurance_vertical, record.claim_status,
    record.claim_type_category, record.reported_date, record.loss_date, record.policy_start_date,
    record.policy_end_date, step.status_category, step.status_label, step.days_in_step
)
