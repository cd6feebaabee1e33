-- uses: merged_claims
WITH days AS (
    SELECT insurance_vertical, reported_date, count(*) AS claims
    FROM merged_claims
    WHERE reported_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, ifnull(sum(earlier.claims), 0)::BIGINT AS prior_28_claims
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.insurance_vertical IS NOT DISTINCT FROM today.insurance_vertical
        AND today.reported_date - earlier.reported_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    *,
    surge_ratio: 28 * claims / nullif(prior_28_claims, 0),
    is_surge: claims >= 5 AND 28 * claims > 3 * prior_28_claims
        AND reported_date - min(reported_date) OVER () >= 28
FROM compared
