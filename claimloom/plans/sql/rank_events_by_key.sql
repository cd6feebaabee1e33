-- uses: payout_rows
SELECT
    * EXCLUDE (received_at, completed),
    payment_status_rank: rank() OVER (reference ORDER BY transaction_ts NULLS FIRST),
    first_transaction_ts: min(transaction_ts) OVER reference,
    last_transaction_ts: max(transaction_ts) OVER reference,
    first_payout_ts: min(transaction_ts) FILTER (completed) OVER reference,
    last_payout_ts: max(transaction_ts) FILTER (completed) OVER reference
FROM payout_rows
WINDOW reference AS (PARTITION BY claim_reference)
