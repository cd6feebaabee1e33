-- uses: payout_rows
SELECT
    * EXCLUDE (received_at, completed),
    (row_number() OVER payments)::INTEGER AS payment_sequence
FROM payout_rows
WINDOW payments AS (
    PARTITION BY claim_reference
    ORDER BY transaction_ts NULLS FIRST, payment_reference NULLS FIRST, payout_status NULLS FIRST,
        payout_amount_usd NULLS FIRST, quote_id NULLS FIRST
)
