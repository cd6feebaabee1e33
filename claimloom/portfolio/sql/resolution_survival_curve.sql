-- uses: timed_steps
WITH lifetimes AS (
    SELECT
        insurance_vertical,
        resolved_on: min(step_day) FILTER (is_terminal),
        duration_days: (ifnull(resolved_on, DATE '2025-01-01') - min(step_day))::INTEGER
    FROM timed_steps
    WHERE step_day < DATE '2025-01-01'
    GROUP BY claim_id, insurance_vertical
), durations AS (
    SELECT
        insurance_vertical, duration_days,
        at_risk: (
            sum(count(*)) OVER (PARTITION BY insurance_vertical ORDER BY duration_days DESC)
        )::BIGINT,
        resolved: count(resolved_on),
        censored: count(*) - count(resolved_on)
    FROM lifetimes
    GROUP BY insurance_vertical, duration_days
)
SELECT
    *,
    product(1 - resolved / at_risk) OVER (PARTITION BY insurance_vertical ORDER BY duration_days)
        AS unresolved_share
FROM durations
