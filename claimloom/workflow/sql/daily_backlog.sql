-- Lists every claim on every day.
-- uses: categorized_steps
WITH stays AS (
    SELECT
        *,
        ifnull(
            lead(step_day) OVER (PARTITION BY claim_id ORDER BY step_sequence),
            max(step_day) OVER () + 1
        ) - step_day AS days
    FROM categorized_steps
), claim_days AS (
    SELECT step_day + unnest(range(days))::INTEGER AS backlog_date, insurance_vertical, category
    FROM stays
    WHERE NOT is_terminal
)
SELECT *, count(*) AS open_claims
FROM claim_days
GROUP BY ALL
