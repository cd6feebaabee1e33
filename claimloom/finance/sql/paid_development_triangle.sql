-- uses: claim_rows, payout_rows
WITH losses AS (
    SELECT
        claim_reference,
        insurance_vertical: min(insurance_vertical),
        loss_quarter:
            date_trunc('quarter', min(loss_date) FILTER (loss_date <> DATE '1970-01-01'))::DATE
    FROM claim_rows
    GROUP BY claim_reference
), payments AS (
    SELECT
        insurance_vertical, loss_quarter,
        amount: payout_amount_usd::DECIMAL(28, 2),
        paid_in: date_diff('quarter', loss_quarter, transaction_ts::DATE),
        dev_quarter:
            unnest(range(date_diff('quarter', loss_quarter, DATE '2024-12-31') + 1))::INTEGER
    FROM payout_rows
    JOIN losses USING (claim_reference)
    WHERE completed AND isfinite(payout_amount_usd)
        AND transaction_ts::DATE BETWEEN loss_quarter AND DATE '2024-12-31'
)
SELECT
    insurance_vertical, loss_quarter, dev_quarter,
    paid_usd: sum(if(paid_in = dev_quarter, amount, 0))::DOUBLE,
    cumulative_usd: sum(if(paid_in <= dev_quarter, amount, 0))::DOUBLE
FROM payments
GROUP BY insurance_vertical, loss_quarter, dev_quarter
