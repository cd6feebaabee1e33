-- Days per step are held as whole trillionths of a day.
-- uses: int_claim_master
SELECT
    insurance_vertical,
    avg_steps_per_claim: round(avg(10 * steps)) / 10,
    avg_days_between_steps:
        round(avg((2000000000000 * days::HUGEINT + steps) // (2 * steps)) / 1e11) / 10,
    avg_resolution_days: round(avg(10 * days)) / 10,
    settled_rate_pct: round(avg(1000 * ops_reached_settled_flag)) / 10,
    avg_doc_friction: round(avg(10 * ops_cnt_doc_missing_status)) / 10
FROM (
    SELECT *, ops_total_steps_count AS steps, ops_time_to_latest_status AS days
    FROM int_claim_master
)
GROUP BY 1
