-- uses: timed_steps
WITH lifetimes AS (
    SELECT
        claim_id, insurance_vertical,
        opened_in: date_trunc('month', min(step_day)),
        resolved_in: date_trunc('month', min(step_day) FILTER (is_terminal)),
        days: min(step_day) FILTER (is_terminal) - min(step_day)
    FROM timed_steps
    GROUP BY claim_id, insurance_vertical
), claim_months AS (
    SELECT
        *,
        month_start: unnest(
            generate_series(opened_in, (SELECT max(step_day) FROM timed_steps), INTERVAL 1 MONTH)
        )::DATE
    FROM lifetimes
), months AS (
    SELECT
        insurance_vertical, month_start,
        opened: count(*) FILTER (opened_in = month_start),
        resolved: count(*) FILTER (resolved_in = month_start),
        unresolved_at_end: count(*) FILTER (resolved_in IS NULL OR resolved_in > month_start),
        avg_days_to_resolve: avg(days) FILTER (resolved_in = month_start)
    FROM claim_months
    GROUP BY insurance_vertical, month_start
)
SELECT
    *,
    lag(opened, 12) OVER (PARTITION BY insurance_vertical ORDER BY month_start)
        AS opened_year_before
FROM months
