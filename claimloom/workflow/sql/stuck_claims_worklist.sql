-- uses: timed_steps
WITH last_steps AS (
    SELECT
        *,
        (DATE '2025-01-01' - step_day)::INTEGER AS idle_days,
        (DATE '2025-01-01' - min(step_day) OVER (PARTITION BY claim_id))::INTEGER AS age_days
    FROM timed_steps
    WHERE step_day < DATE '2025-01-01'
    QUALIFY step_sequence = max(step_sequence) OVER (PARTITION BY claim_id)
)
SELECT
    claim_id, insurance_vertical, status_category, status_label,
    transition_ts AS last_transition_ts, idle_days, age_days,
    (row_number() OVER queue)::INTEGER AS queue_rank
FROM last_steps
WHERE idle_days > 14 AND NOT is_terminal
WINDOW queue AS (PARTITION BY insurance_vertical ORDER BY idle_days DESC, claim_id)
