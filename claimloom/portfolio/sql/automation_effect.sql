-- uses: marked_log, merged_claims
WITH per_claim AS (
    SELECT
        claim_id,
        automatic_steps: count(*) FILTER (lower(trim(TransitionType, ' ')) = 'auto'),
        manual_steps: count(*) FILTER (lower(trim(TransitionType, ' ')) = 'manual'),
        days: max(transition_ts)::DATE - min(transition_ts)::DATE,
        settled: bool_or(marks_settled)::INTEGER
    FROM marked_log
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
)
SELECT
    insurance_vertical,
    handling: ['unknown', 'automatic', 'manual', 'mixed'][
        1 + sign(automatic_steps) + 2 * sign(manual_steps)
    ],
    claims: count(*),
    share_pct: 100 * count(*) / sum(count(*)) OVER (PARTITION BY insurance_vertical),
    avg_manual_steps: avg(manual_steps),
    avg_resolution_days: avg(days),
    settled_rate_pct: avg(100 * settled)
FROM per_claim
LEFT JOIN merged_claims USING (claim_id)
GROUP BY 1, 2
