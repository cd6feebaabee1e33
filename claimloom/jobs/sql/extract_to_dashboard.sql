-- uses: ingest_claims_csv, ingest_claim_logs_csv, ingest_payouts_csv
WITH raw_claims AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values) FROM ingest_claims_csv
), raw_claim_logs AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values), NULL::TIMESTAMP AS received_at
    FROM ingest_claim_logs_csv
), raw_claim_payouts AS (
    SELECT * EXCLUDE (line_id, field_count, unreadable_values), NULL::TIMESTAMP AS received_at
    FROM ingest_payouts_csv
)
SELECT * FROM (${kpi_summary_dashboard})
