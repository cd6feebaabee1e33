-- uses: log_rows, payout_rows
WITH happenings (claim_reference, event_ts, event_kind, event_status, detail, amount_usd, paid) AS (
    SELECT claim_reference, transition_ts, 'status', status_category, status_label, NULL, false
    FROM log_rows
    UNION ALL
    SELECT
        claim_reference, transaction_ts, 'payment', payout_status, payment_reference,
        payout_amount_usd, completed
    FROM payout_rows
)
SELECT
    claim_reference,
    (row_number() OVER history)::INTEGER AS event_no,
    event_ts, event_kind, event_status, detail, amount_usd,
    ifnull(sum(amount_usd) FILTER (paid) OVER history, 0) AS paid_so_far_usd
FROM happenings
WHERE claim_reference IS NOT NULL
WINDOW history AS (
    PARTITION BY claim_reference
    ORDER BY event_ts NULLS FIRST, event_kind = 'payment', event_status NULLS FIRST,
        detail NULLS FIRST, amount_usd NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
