-- uses: log_rows, payout_rows
WITH arrivals (feed, happened_at, received_at, paid) AS (
    SELECT 'claim_logs', transition_ts, received_at, NULL FROM log_rows
    UNION ALL
    SELECT
        'claim_payouts', transaction_ts, received_at, if(completed, ifnull(payout_amount_usd, 0), 0)
    FROM payout_rows
), judged AS (
    SELECT
        *,
        event_month: date_trunc('month', happened_at)::DATE,
        in_time: received_at < event_month + INTERVAL 1 MONTH,
        delay: (received_at::DATE - happened_at::DATE)::INTEGER
    FROM arrivals
    WHERE happened_at IS NOT NULL
)
SELECT
    feed, event_month,
    final_rows: count(*),
    rows_at_close: count(*) FILTER (in_time),
    rows_7plus_days_late: count(*) FILTER (delay >= 7),
    max_delay_days: max(delay),
    final_paid_usd: sum(paid),
    paid_at_close_usd: sum(if(in_time OR paid IS NULL, paid, 0))
FROM judged
GROUP BY feed, event_month
