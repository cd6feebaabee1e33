-- uses: merged_claims, log_rows
WITH candidates AS (
    SELECT
        claim_id,
        earlier_claim_id: lag(claim_id) OVER same_kind,
        quote_id,
        loss_gap_days: (loss_date - lag(loss_date) OVER same_kind)::INTEGER
    FROM merged_claims
    WHERE COLUMNS(['quote_id', 'claim_type_category', 'loss_date']) IS NOT NULL
    WINDOW same_kind AS (
        PARTITION BY quote_id, lower(trim(claim_type_category, ' '))
        ORDER BY loss_date, reported_date NULLS FIRST, claim_id
    )
    QUALIFY loss_gap_days <= 3
), marked AS (
    SELECT claim_id FROM log_rows WHERE lower(status_category) = 'duplicate complaint'
)
SELECT
    *,
    marked_duplicate: (claim_id IN (FROM marked) OR earlier_claim_id IN (FROM marked)) IS TRUE
FROM candidates
