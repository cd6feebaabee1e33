-- The least vertical of each claim reference.
-- uses: claim_rows
SELECT claim_reference, min(insurance_vertical) AS insurance_vertical
FROM claim_rows
GROUP BY claim_reference
