-- uses: greatest_claims
WITH entries AS (
    SELECT
        claim_id, NULL::TIMESTAMP AS valid_from, false AS is_deletion,
        claim_status, insurance_vertical, claim_type_category, loss_date, policy_end_date
    FROM greatest_claims
    UNION
    SELECT
        claimid, make_timestamp(epoch_us(changed_at)), change_type = 'delete',
        claimstatus, insurancevertical, claimtypecategory, lossdate, policyenddate
    FROM claim_amendments
    WHERE claimid IS NOT NULL
    QUALIFY amendment_id = max(amendment_id) OVER (PARTITION BY claimid, changed_at)
), changes AS (
    SELECT
        *,
        content: [
            is_deletion::VARCHAR, claim_status, insurance_vertical, claim_type_category,
            loss_date::VARCHAR, policy_end_date::VARCHAR
        ]
    FROM entries
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY claim_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    claim_id,
    version_no: (count(*) FILTER (NOT is_deletion) OVER history)::INTEGER,
    claim_status, insurance_vertical, claim_type_category, loss_date, policy_end_date, valid_from,
    valid_to: lead(valid_from) OVER history
FROM changes
WINDOW history AS (PARTITION BY claim_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_deletion
