-- uses: timed_steps
SELECT
    claim_id, step_sequence, insurance_vertical, category, days_in_step,
    peer_steps: count(*) OVER peers,
    q1_days: quantile_disc(days_in_step, 0.25) OVER peers,
    q3_days: quantile_disc(days_in_step, 0.75) OVER peers
FROM timed_steps
WHERE days_in_step IS NOT NULL
WINDOW peers AS (PARTITION BY insurance_vertical, category)
QUALIFY days_in_step >= 7 AND days_in_step > q3_days + 3 * (q3_days - q1_days)
