-- Looks up every claim's last step at every month end.
-- uses: timed_steps
WITH month_ends AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(step_day), max(step_day), INTERVAL 1 DAY)))
        AS month_end
    FROM timed_steps
), standings AS (
    SELECT
        month_end, claim_id, insurance_vertical,
        is_closed: arg_max(is_terminal, step_sequence),
        idle_days: month_end - max(step_day),
        age_days: month_end - min(step_day)
    FROM month_ends
    JOIN timed_steps ON step_day <= month_end
    GROUP BY month_end, claim_id, insurance_vertical
)
SELECT
    month_end, insurance_vertical,
    idle_band: CASE WHEN idle_days <= 6 THEN '0-6' WHEN idle_days <= 14 THEN '7-14' ELSE '15+' END,
    open_claims: count(*),
    avg_idle_days: avg(idle_days),
    avg_age_days: avg(age_days)
FROM standings
WHERE NOT is_closed
GROUP BY ALL
