-- uses: categorized_steps, terminal_categories
WITH changes AS (
    SELECT
        *,
        step_sequence > min(step_sequence) OVER (PARTITION BY claim_id, category) AS is_return,
        category IN ('submitted', 'under assessment', 'action required', 'processing')
            AND from_category IN (FROM terminal_categories) AS is_reopening,
        lead(step_day) OVER (PARTITION BY claim_id ORDER BY step_sequence) - step_day AS days
    FROM categorized_steps
    WHERE category IS DISTINCT FROM from_category
)
SELECT
    claim_id,
    return_count: count(*) FILTER (is_return),
    reopen_count: count(*) FILTER (is_reopening),
    first_reopened_ts: min(transition_ts) FILTER (is_reopening),
    reopened_from: arg_min(from_category, step_sequence) FILTER (is_reopening),
    rework_days: ifnull(sum(days) FILTER (is_return), 0)::BIGINT
FROM changes
GROUP BY claim_id
HAVING return_count + reopen_count > 0
