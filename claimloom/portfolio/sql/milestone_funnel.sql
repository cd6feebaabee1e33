-- uses: merged_claims, agg_logs
WITH progress AS (
    SELECT
        insurance_vertical,
        flags: [
            sign(total_steps_count), reached_approved_flag, reached_settled_flag,
            reached_payment_complete_flag
        ],
        times: [
            first_transition_ts, reached_approve_flag_first_ts, reached_settled_flag_first_ts,
            reached_payment_complete_flag_first_ts
        ],
        stage_no: unnest([1, 2, 3, 4])
    FROM merged_claims
    LEFT JOIN agg_logs USING (claim_id)
), stages AS (
    SELECT
        insurance_vertical, stage_no,
        stage: ['logged', 'approved', 'settled', 'payment_complete'][stage_no],
        claims: count(*),
        reached: count(*) FILTER (flags[stage_no] = 1),
        reached_in_order: count(*) FILTER (
            list_count(times[:stage_no]) = stage_no
            AND times[:stage_no] = list_sort(times[:stage_no])
        ),
        avg_days_from_start: avg(times[stage_no]::DATE - times[1]::DATE)
    FROM progress
    GROUP BY insurance_vertical, stage_no
)
SELECT
    * EXCLUDE (avg_days_from_start),
    100 * reached_in_order / nullif(lag(reached_in_order, 1, claims) OVER funnel, 0)
        AS conversion_pct,
    avg_days_from_start
FROM stages
WINDOW funnel AS (PARTITION BY insurance_vertical ORDER BY stage_no)
