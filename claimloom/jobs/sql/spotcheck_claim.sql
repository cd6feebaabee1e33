WITH spotcheck_requests AS (FROM spotcheck_requests ORDER BY request_id LIMIT 1)
SELECT * FROM (${spotcheck_claim_list})
