WITH claim_checks AS (
    SELECT
        claim_id_null: claimid IS NULL,
        claim_id_repeated: claimid IS NOT NULL AND count(*) OVER (PARTITION BY claimid) > 1,
        reference_shared: claimreference IS NOT NULL
            AND count(DISTINCT claimid) OVER (PARTITION BY claimreference) > 1,
        claim_without_log: NOT EXISTS (FROM raw_claim_logs AS l WHERE l.claimid = c.claimid)
    FROM raw_claims AS c
), log_checks AS (
    SELECT
        log_without_claim: NOT EXISTS (FROM raw_claims AS c WHERE c.claimid = l.claimid),
        log_reference_mismatch: claimreference IS NOT NULL
            AND claimid IN (SELECT claimid FROM raw_claims)
            AND NOT EXISTS (
                FROM raw_claims AS c
                WHERE c.claimid = l.claimid AND c.claimreference = l.claimreference
            )
    FROM raw_claim_logs AS l
), payout_checks AS (
    SELECT
        payout_without_claim:
            NOT EXISTS (FROM raw_claims AS c WHERE c.claimreference = p.claimreference),
        payout_quote_mismatch: quoteid IS NOT NULL
            AND claimreference IN (SELECT claimreference FROM raw_claims)
            AND NOT EXISTS (
                FROM raw_claims AS c
                WHERE c.claimreference = p.claimreference AND c.quoteid = p.quoteid
            ),
        payment_shared: paymentreference IS NOT NULL
            AND count(DISTINCT claimreference) OVER (PARTITION BY paymentreference) > 1
    FROM raw_claim_payouts AS p
), counts AS (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM claim_checks
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM log_checks
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false)) FROM payout_checks
)
SELECT check_name, checked_rows, failed_rows
FROM counts UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
