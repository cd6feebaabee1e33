-- uses: claim_rows, log_rows, payout_rows, fact_claim_status, terminal_categories
WITH last_steps AS (
    FROM fact_claim_status QUALIFY step_sequence = count(*) OVER (PARTITION BY claim_id)
), finished AS (
    SELECT claim_id
    FROM last_steps JOIN claim_rows USING (claim_id)
    WHERE transition_ts < DATE '2024-01-01' AND lower(status_category) IN (FROM terminal_categories)
    EXCEPT
    SELECT claim_id
    FROM claim_rows JOIN payout_rows USING (claim_reference)
    WHERE transaction_ts >= DATE '2024-01-01'
), finished_references AS (
    SELECT claim_reference
    FROM claim_rows
    GROUP BY claim_reference
    HAVING bool_and((claim_id IN (FROM finished)) IS TRUE)
), placed (table_name, key, archived) AS (
    SELECT 'raw_claims', claim_id, claim_id IN (FROM finished) FROM claim_rows
    UNION ALL
    SELECT 'raw_claim_logs', claim_id, claim_id IN (FROM finished) FROM log_rows
    UNION ALL
    SELECT 'raw_claim_payouts', claim_reference, claim_reference IN (FROM finished_references)
    FROM payout_rows
), places AS (
    SELECT table_name, store: unnest(['archive', 'live'])
    FROM unnest(['raw_claims', 'raw_claim_logs', 'raw_claim_payouts']) AS tables (table_name)
)
SELECT table_name, store, row_count: count(is_row), distinct_keys: count(DISTINCT key)
FROM places
LEFT JOIN (SELECT *, is_row: true, store: if(archived, 'archive', 'live') FROM placed)
    USING (table_name, store)
GROUP BY ALL
