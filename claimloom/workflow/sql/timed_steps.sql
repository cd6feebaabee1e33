-- Steps that have a claim id and a time, with their day, lower-case category and vertical.
-- uses: fact_claim_status, merged_claims, terminal_categories
SELECT
    fact_claim_status.*,
    insurance_vertical,
    transition_ts::DATE AS step_day,
    lower(status_category) AS category,
    (lower(status_category) IN (FROM terminal_categories)) IS TRUE AS is_terminal
FROM fact_claim_status
LEFT JOIN merged_claims USING (claim_id)
WHERE claim_id IS NOT NULL AND transition_ts IS NOT NULL
