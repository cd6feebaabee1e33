-- uses: typed_lines
SELECT
    line_id,
    claim_reference: texts[1],
    quote_id: texts[2],
    transaction_ts: times[3],
    payment_reference: texts[4],
    payout_status: texts[5],
    payout_amount_usd: amounts[6],
    field_count, unreadable_values
FROM typed_lines
WHERE feed = 'claim_payouts'
