-- Payout rows with re-sent ones counted once, and their claim's vertical.
-- uses: payout_rows, reference_verticals
SELECT DISTINCT * EXCLUDE (received_at)
FROM payout_rows
LEFT JOIN reference_verticals USING (claim_reference)
