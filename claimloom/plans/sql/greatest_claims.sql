-- The greatest whole record of each claim id.
-- uses: claim_rows
SELECT DISTINCT ON (claim_id) *
FROM claim_rows
WHERE claim_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
