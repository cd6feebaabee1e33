-- The payment transactions under the library's column names, with times as UTC clock readings.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(transaction_ts)) AS transaction_ts,
        make_timestamp(epoch_us(received_at)) AS received_at
    ),
    ifnull(contains(lower(payout_status), 'completed'), false) AS completed
FROM raw_claim_payouts AS renamed (
    claim_reference, quote_id, transaction_ts, payment_reference, payout_status,
    payout_amount_usd, received_at
)
