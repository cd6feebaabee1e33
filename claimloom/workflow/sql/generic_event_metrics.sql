WITH steps AS (
    SELECT
        user_id, event_type,
        event_day: make_timestamp(epoch_us(ts))::DATE,
        gap_days: event_day - lag(event_day) OVER (PARTITION BY user_id ORDER BY ts),
        is_latest: ts = max(ts) OVER (PARTITION BY user_id),
        is_purchase: event_type ILIKE '%purchase%'
    FROM events
)
SELECT
    user_id,
    total_steps: count(*),
    first_day: min(event_day),
    last_day: max(event_day),
    max_gap_days: max(gap_days)::INTEGER,
    latest_rows: count(*) FILTER (is_latest),
    latest_event_type: max(event_type) FILTER (is_latest),
    reached_purchase_flag: (bool_or(is_purchase) IS TRUE)::INTEGER,
    days_to_purchase: (min(event_day) FILTER (is_purchase) - first_day)::INTEGER,
    error_steps: count(*) FILTER (lower(event_type) = 'error')
FROM steps
GROUP BY user_id
