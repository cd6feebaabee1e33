-- uses: payout_rows
WITH payments AS (
    SELECT
        claim_reference, payment_reference,
        amount_usd: payout_amount_usd,
        paid_ts: min(transaction_ts)
    FROM payout_rows
    WHERE completed AND isfinite(payout_amount_usd) AND payout_amount_usd > 0
        AND COLUMNS(['claim_reference', 'payment_reference', 'transaction_ts']) IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    earlier_payment_reference: lag(payment_reference) OVER same_amount,
    gap_days: (paid_ts::DATE - lag(paid_ts::DATE) OVER same_amount)::INTEGER
FROM payments
WINDOW same_amount AS (PARTITION BY claim_reference, amount_usd ORDER BY paid_ts, payment_reference)
QUALIFY gap_days <= 7
