-- uses: winning_amendments
WITH raw_claims AS (
    FROM raw_claims ANTI JOIN winning_amendments USING (claimid)
    UNION ALL
    SELECT * EXCLUDE (amendment_id, changed_at, change_type)
    FROM winning_amendments
    WHERE change_type <> 'delete'
)
SELECT * FROM (${int_claim_master})
