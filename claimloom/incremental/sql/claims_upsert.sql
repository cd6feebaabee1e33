-- uses: greatest_claims, winning_amendments
SELECT *, NULL::BIGINT AS last_amendment_id
FROM greatest_claims
ANTI JOIN winning_amendments ON claim_id = claimid
UNION ALL
SELECT * EXCLUDE (amendment_id, changed_at, change_type), amendment_id
FROM winning_amendments
WHERE change_type <> 'delete'
