-- uses: fact_claim_status, log_rows
WITH loads AS (
    SELECT
        claim_id,
        last_load: 1 + (max(received_at) >= DATE '2024-11-01')::INTEGER
            + (max(received_at) >= DATE '2024-12-01')::INTEGER
    FROM log_rows
    GROUP BY claim_id
)
SELECT facts.*, last_load
FROM fact_claim_status AS facts
JOIN loads ON loads.claim_id IS NOT DISTINCT FROM facts.claim_id
