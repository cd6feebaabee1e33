-- uses: claim_rows, fact_claim_status, agg_payout, int_claim_master
WITH tied AS (
    SELECT claim_id FROM fact_claim_status WHERE is_current_step GROUP BY ALL HAVING count(*) > 1
)
SELECT
    insurance_vertical,
    claim_rows: (
        SELECT count(*) FROM claim_rows AS c
        WHERE c.insurance_vertical IS NOT DISTINCT FROM master.insurance_vertical
    ),
    distinct_claims: count(DISTINCT claim_id),
    master_rows: count(*),
    tied_claims: count(DISTINCT claim_id) FILTER (claim_id IN (FROM tied)),
    master_payout_usd: sum(fin_total_payout_amount_usd),
    once_payout_usd: (
        SELECT ifnull(sum(total_payout_amount_usd), 0)
        FROM (SELECT DISTINCT claim_reference, insurance_vertical FROM claim_rows) AS c
        JOIN agg_payout USING (claim_reference)
        WHERE c.insurance_vertical IS NOT DISTINCT FROM master.insurance_vertical
    )
FROM int_claim_master AS master
GROUP BY insurance_vertical
