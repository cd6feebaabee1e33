-- uses: payout_rows, reference_verticals
WITH losses AS (
    SELECT claim_reference, sum(payout_amount_usd::DECIMAL(28, 2)) AS amount
    FROM payout_rows
    WHERE completed AND isfinite(payout_amount_usd) AND claim_reference IS NOT NULL
    GROUP BY claim_reference
    HAVING amount > 0
)
SELECT
    insurance_vertical,
    loss_rank: (row_number() OVER ranking)::INTEGER,
    claim_reference,
    paid_usd: amount::DOUBLE,
    share_pct: 100 * amount::DOUBLE / sum(amount::DOUBLE) OVER vertical,
    cumulative_share_pct: 100 * sum(amount::DOUBLE) OVER ranking / sum(amount::DOUBLE) OVER vertical
FROM losses
LEFT JOIN reference_verticals USING (claim_reference)
WINDOW
    vertical AS (PARTITION BY insurance_vertical),
    ranking AS (PARTITION BY insurance_vertical ORDER BY amount DESC, claim_reference)
QUALIFY loss_rank <= 100
