-- uses: merged_claims, payout_rows
SELECT
    claim.claim_id, claim.quote_id, claim.reported_date,
    prior_claims: count(earlier.claim_id),
    prior_claims_365d: count(*) FILTER (claim.reported_date - earlier.reported_date <= 365),
    days_since_previous: min(claim.reported_date - earlier.reported_date)::INTEGER,
    paid_before_usd: (
        SELECT ifnull(sum(payout_amount_usd::DECIMAL(28, 2)), 0)::DOUBLE
        FROM payout_rows
        WHERE quote_id = claim.quote_id AND transaction_ts < claim.reported_date
            AND completed AND isfinite(payout_amount_usd)
    )
FROM merged_claims AS claim
LEFT JOIN merged_claims AS earlier
    ON earlier.quote_id = claim.quote_id AND earlier.reported_date < claim.reported_date
WHERE claim.quote_id IS NOT NULL AND claim.reported_date IS NOT NULL
GROUP BY claim.claim_id, claim.quote_id, claim.reported_date
