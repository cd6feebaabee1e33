-- uses: merged_claims, payout_rows
WITH population AS (
    SELECT
        claim_id, claim_reference, insurance_vertical,
        is_paid: (claim_reference IN (SELECT claim_reference FROM payout_rows WHERE completed))
            IS TRUE
    FROM merged_claims
)
SELECT
    *,
    draw_no: (row_number() OVER (stratum ORDER BY sha256('2025-01:' || claim_id)))::INTEGER,
    stratum_claims: count(*) OVER stratum,
    weight: stratum_claims / ceil(stratum_claims / 50)
FROM population
WINDOW stratum AS (PARTITION BY insurance_vertical, is_paid)
QUALIFY draw_no <= ceil(stratum_claims / 50)
