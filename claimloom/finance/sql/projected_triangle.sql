-- The chain ladder over a "triangle" that the enclosing statement provides.
WITH factors AS (
    SELECT
        insurance_vertical, dev_quarter,
        base: sum(cumulative_usd::DECIMAL(28, 2) - paid_usd::DECIMAL(28, 2))::DOUBLE,
        factor: if(base > 0, sum(cumulative_usd) / base, 1)
    FROM triangle
    GROUP BY insurance_vertical, dev_quarter
), latest AS (
    SELECT
        insurance_vertical, loss_quarter,
        latest_dev_quarter: max(dev_quarter),
        paid_to_date_usd: arg_max(cumulative_usd, dev_quarter)
    FROM triangle
    GROUP BY insurance_vertical, loss_quarter
), projected AS (
    SELECT latest.*, ifnull(product(factor), 1) AS factor_to_ultimate
    FROM latest
    LEFT JOIN factors
        ON factors.insurance_vertical IS NOT DISTINCT FROM latest.insurance_vertical
        AND dev_quarter > latest_dev_quarter
    GROUP BY ALL
)
SELECT
    *,
    ultimate_usd: paid_to_date_usd * factor_to_ultimate,
    reserve_usd: ultimate_usd - paid_to_date_usd
FROM projected
