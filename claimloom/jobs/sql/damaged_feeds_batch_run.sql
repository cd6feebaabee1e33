-- uses: ingest_claims_csv, ingest_claim_logs_csv, ingest_payouts_csv
WITH raw_claims AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values) FROM ingest_claims_csv
), raw_claim_logs AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values), received_at: TIMESTAMP 'epoch'
    FROM ingest_claim_logs_csv
), raw_claim_payouts AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values), received_at: TIMESTAMP 'epoch'
    FROM ingest_payouts_csv
)
SELECT * FROM (${batch_manifest})
UNION ALL
SELECT 'quarantine', count(*), 4, 4 * count(*) - count(feed) - count(file_name) - count(line_no)
    - count(line_text)
FROM judged_lines
WHERE verdict = 'quarantined'
