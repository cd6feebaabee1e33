-- One row per claim id, each attribute taking its least value.
-- uses: claim_rows
SELECT claim_id, min(COLUMNS(* EXCLUDE (claim_id)))
FROM claim_rows
WHERE claim_id IS NOT NULL
GROUP BY claim_id
