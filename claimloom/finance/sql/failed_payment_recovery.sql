-- uses: distinct_transactions
WITH failures AS (
    SELECT
        *,
        (
            SELECT min(later.transaction_ts)::DATE
            FROM distinct_transactions AS later
            WHERE later.completed AND later.claim_reference = failure.claim_reference
                AND later.transaction_ts >= failure.transaction_ts
        ) - transaction_ts::DATE AS days
    FROM distinct_transactions AS failure
    WHERE payout_status ILIKE '%failed%' AND NOT completed
        AND claim_reference IS NOT NULL AND transaction_ts IS NOT NULL
)
SELECT
    insurance_vertical,
    failure_month: date_trunc('month', transaction_ts)::DATE,
    failures: count(*),
    recovered: count(days),
    claims: count(DISTINCT claim_reference),
    avg_days_to_recover: avg(days),
    max_days_to_recover: max(days)::INTEGER
FROM failures
GROUP BY 1, 2
