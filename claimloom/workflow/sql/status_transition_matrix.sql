-- uses: categorized_steps
SELECT
    insurance_vertical, from_category,
    to_category: category,
    moves: count(*),
    claims: count(DISTINCT claim_id),
    share: count(*) / sum(count(*)) OVER (PARTITION BY insurance_vertical, from_category),
    avg_days: avg(move_days),
    median_days: quantile_disc(move_days, 0.5)
FROM categorized_steps
WHERE from_category IS NOT NULL
GROUP BY insurance_vertical, from_category, category
