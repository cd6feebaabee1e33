-- uses: distinct_transactions
WITH paid AS (
    SELECT
        insurance_vertical,
        paid_on: transaction_ts::DATE,
        row_count: count(*),
        amount: sum(payout_amount_usd::DECIMAL(28, 2))
    FROM distinct_transactions
    WHERE completed AND isfinite(payout_amount_usd) AND transaction_ts IS NOT NULL
    GROUP BY ALL
), seen_later AS (
    SELECT *, paid_on + unnest(range(days_left + 1))::INTEGER AS payout_date
    FROM (SELECT *, max(paid_on) OVER () - paid_on AS days_left FROM paid)
)
SELECT
    insurance_vertical, payout_date,
    transactions: sum(if(paid_on = payout_date, row_count, 0))::BIGINT,
    paid_usd: sum(if(paid_on = payout_date, amount, 0))::DOUBLE,
    paid_30d_usd: sum(if(payout_date - paid_on < 30, amount, 0))::DOUBLE,
    paid_ytd_usd: sum(if(year(paid_on) = year(payout_date), amount, 0))::DOUBLE
FROM seen_later
GROUP BY insurance_vertical, payout_date
