-- uses: claim_rows, fact_claim_status
SELECT
    claim_id, claim_status,
    finding: CASE
        WHEN count(step_sequence) = 0 THEN 'no_log'
        WHEN claim_status IS NULL THEN 'status_missing'
        ELSE 'differs'
    END,
    log_category: last(status_category ORDER BY step_sequence),
    log_ts: max(transition_ts)
FROM claim_rows
LEFT JOIN (FROM fact_claim_status WHERE is_current_step) USING (claim_id)
WHERE claim_id IS NOT NULL
GROUP BY claim_id, claim_status
HAVING bool_or(lower(trim(claim_status, ' ')) = lower(trim(status_category, ' '))) IS NOT TRUE
