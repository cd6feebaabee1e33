-- The amendment that counts for each claim id.
SELECT DISTINCT ON (claimid) *
FROM claim_amendments
WHERE claimid IS NOT NULL
ORDER BY changed_at DESC, amendment_id DESC
