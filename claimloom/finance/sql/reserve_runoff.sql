-- uses: chain_ladder_reserves
WITH raw_claim_payouts AS (
    FROM raw_claim_payouts WHERE epoch(received_at) < epoch(DATE '2024-01-01')
), triangle AS (
    FROM (${paid_development_triangle})
    WHERE loss_quarter + to_months(3 * dev_quarter) <= DATE '2023-12-31'
)
SELECT
    earlier.insurance_vertical, earlier.loss_quarter,
    reserve_then_usd: earlier.reserve_usd,
    paid_since_usd: later.paid_to_date_usd - earlier.paid_to_date_usd,
    reserve_now_usd: later.reserve_usd,
    surplus_usd: reserve_then_usd - paid_since_usd - reserve_now_usd
FROM (${projected_triangle}) AS earlier
JOIN chain_ladder_reserves AS later
    ON later.insurance_vertical IS NOT DISTINCT FROM earlier.insurance_vertical
    AND later.loss_quarter = earlier.loss_quarter
