-- Solves the regression from the three pairwise correlations.
-- uses: agg_logs, merged_claims
WITH points AS (
    SELECT
        insurance_vertical,
        y: ln(1 + (last_transition_ts::DATE - first_transition_ts::DATE)),
        x1: ln(1 + cnt_doc_missing_status),
        x2: ln(1 + cnt_action_required_status)
    FROM agg_logs
    LEFT JOIN merged_claims USING (claim_id)
    WHERE claim_id IS NOT NULL AND first_transition_ts IS NOT NULL
), fits AS (
    SELECT
        insurance_vertical,
        claims: count(*),
        r1: corr(y, x1),
        r2: corr(y, x2),
        r12: corr(x1, x2),
        spread: if(claims >= 30 AND isfinite(r1 + r2) AND r12 * r12 <= 0.9999, 1 - r12 * r12, NULL),
        doc_effect: (r1 - r2 * r12) / spread * stddev_pop(y) / stddev_pop(x1),
        action_effect: (r2 - r1 * r12) / spread * stddev_pop(y) / stddev_pop(x2),
        intercept: avg(y) - doc_effect * avg(x1) - action_effect * avg(x2),
        r_squared: (r1 * r1 + r2 * r2 - 2 * r1 * r2 * r12) / spread
    FROM points
    GROUP BY insurance_vertical
)
SELECT insurance_vertical, claims, intercept, doc_effect, action_effect, r_squared
FROM fits
