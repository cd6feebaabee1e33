-- uses: distinct_transactions
WITH ordered AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY transaction_ts NULLS FIRST, payout_status NULLS FIRST,
                payout_amount_usd NULLS FIRST
        ) AS place
    FROM distinct_transactions
    WHERE claim_reference IS NOT NULL AND payment_reference IS NOT NULL
)
SELECT
    claim_reference, payment_reference,
    attempt_no: (row_number() OVER attempts)::INTEGER,
    status_rows: count(*),
    failed_rows: count(*) FILTER (payout_status ILIKE '%failed%'),
    first_ts: min(transaction_ts),
    last_ts: max(transaction_ts),
    final_status: last(payout_status ORDER BY place),
    is_completed: bool_or(completed),
    completed_ts: last(transaction_ts ORDER BY place) FILTER (completed),
    paid_usd: last(payout_amount_usd ORDER BY place) FILTER (completed)
FROM ordered
GROUP BY claim_reference, payment_reference
WINDOW attempts AS (
    PARTITION BY claim_reference ORDER BY min(transaction_ts) NULLS FIRST, payment_reference
)
