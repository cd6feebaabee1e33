-- uses: categorized_steps
WITH marked AS (
    SELECT *, step_sequence = min(step_sequence) OVER (PARTITION BY claim_id, category) AS is_new
    FROM categorized_steps
), routes AS (
    SELECT
        route: string_agg(category, ' > ' ORDER BY step_sequence) FILTER (is_new),
        steps: count(*),
        days: max(step_day) - min(step_day)
    FROM marked
    GROUP BY claim_id
)
SELECT
    route,
    claims: count(*),
    share: count(*) / sum(count(*)) OVER (),
    route_rank: (rank() OVER (ORDER BY count(*) DESC))::INTEGER,
    avg_steps: avg(steps),
    avg_days: avg(days)
FROM routes
GROUP BY route
