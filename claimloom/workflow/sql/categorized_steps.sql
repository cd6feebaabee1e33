-- Timed steps that have a category, each with the one before it.
-- uses: timed_steps
SELECT
    *,
    lag(category) OVER steps AS from_category,
    (step_day - lag(step_day) OVER steps)::INTEGER AS move_days,
    count(*) FILTER (is_terminal) OVER steps - is_terminal::INTEGER AS earlier_decisions
FROM timed_steps
WHERE category IS NOT NULL
WINDOW steps AS (PARTITION BY claim_id ORDER BY step_sequence)
