-- Counts the open claims at both ends of each month directly, instead of adding up movements.
-- uses: timed_steps
WITH steps AS (
    SELECT
        *,
        was_terminal: lag(is_terminal) OVER claim,
        movement: CASE
            WHEN is_terminal OR was_terminal IS NOT TRUE THEN NULL
            WHEN lower(status_category) IN ('payment processing', 'payment complete') THEN 'payment'
            WHEN lower(status_category)
                IN ('submitted', 'under assessment', 'action required', 'processing')
                THEN 'reopened'
            ELSE 'other'
        END,
        step_month: date_trunc('month', step_day),
        next_month: ifnull(date_trunc('month', lead(step_day) OVER claim), DATE '9999-01-01')
    FROM timed_steps
    WINDOW claim AS (PARTITION BY claim_id ORDER BY step_sequence)
), step_months AS (
    SELECT
        *,
        month_start: unnest(
            generate_series(step_month, (SELECT max(step_day) FROM timed_steps), INTERVAL 1 MONTH)
        )::DATE
    FROM steps
)
SELECT
    insurance_vertical, month_start,
    open_at_start: count(*)
        FILTER (NOT is_terminal AND step_month < month_start AND next_month >= month_start),
    new_claims: count(*) FILTER (step_month = month_start AND was_terminal IS NULL),
    reopened: count(*) FILTER (step_month = month_start AND movement = 'reopened'),
    sent_to_payment: count(*) FILTER (step_month = month_start AND movement = 'payment'),
    other_returns: count(*) FILTER (step_month = month_start AND movement = 'other'),
    closed: count(*) FILTER (step_month = month_start AND is_terminal AND was_terminal IS NOT TRUE),
    open_at_end: count(*) FILTER (NOT is_terminal AND next_month > month_start)
FROM step_months
GROUP BY ALL
