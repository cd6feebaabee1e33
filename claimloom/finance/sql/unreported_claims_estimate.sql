-- Each claim counts as one dollar, paid on the day of its report.
-- uses: claim_rows
WITH losses AS (
    SELECT
        insurance_vertical: min(insurance_vertical),
        loss_quarter:
            date_trunc('quarter', min(loss_date) FILTER (loss_date <> DATE '1970-01-01'))::DATE,
        reported_on: min(reported_date)
    FROM claim_rows
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
), ages AS (
    SELECT
        insurance_vertical, loss_quarter,
        reported_in: date_diff('quarter', loss_quarter, reported_on),
        dev_quarter: unnest(range(date_diff('quarter', loss_quarter, DATE '2024-12-31') + 1))
    FROM losses
    WHERE reported_on BETWEEN loss_quarter AND DATE '2024-12-31'
), triangle AS (
    SELECT
        insurance_vertical, loss_quarter, dev_quarter,
        paid_usd: count(*) FILTER (reported_in = dev_quarter),
        cumulative_usd: count(*) FILTER (reported_in <= dev_quarter)
    FROM ages
    GROUP BY ALL
)
SELECT
    insurance_vertical, loss_quarter,
    reported_claims: paid_to_date_usd,
    factor_to_ultimate,
    unreported_claims: reserve_usd
FROM (${projected_triangle})
