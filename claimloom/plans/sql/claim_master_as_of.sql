WITH
    raw_claims AS (FROM raw_claims WHERE (reporteddate < DATE '2024-06-01') IS NOT FALSE),
    raw_claim_logs AS (FROM raw_claim_logs WHERE epoch(received_at) < epoch(DATE '2024-06-01')),
    raw_claim_payouts AS (
        FROM raw_claim_payouts WHERE epoch(received_at) < epoch(DATE '2024-06-01')
    )
SELECT * FROM (${int_claim_master})
