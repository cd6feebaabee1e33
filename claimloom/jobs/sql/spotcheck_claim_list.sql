WITH
    raw_claims AS (FROM raw_claims SEMI JOIN spotcheck_requests USING (claimid)),
    raw_claim_logs AS (FROM raw_claim_logs SEMI JOIN spotcheck_requests USING (claimid)),
    raw_claim_payouts AS (
        FROM raw_claim_payouts SEMI JOIN spotcheck_requests USING (claimreference)
    )
SELECT * FROM (${int_claim_master})
