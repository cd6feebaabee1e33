-- The claim records under the library's column names.
SELECT *
FROM raw_claims AS renamed (
    claim_id, claim_reference, quote_id, insurance_vertical, claim_status, claim_type_category,
    reported_date, loss_date, policy_start_date, policy_end_date
)
