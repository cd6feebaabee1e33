-- Pairs every transaction with its whole history.
-- uses: fact_claim_payout, marked_log
WITH statuses AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY transition_ts, TransitionType NULLS FIRST, status_category NULLS FIRST,
                status_label NULLS FIRST, claim_reference
        ) AS place
    FROM marked_log
), histories AS (
    SELECT
        payout.claim_reference, payment_sequence, transaction_ts, payout_status,
        place: max(place),
        was_settled: bool_or(marks_settled) IS TRUE
    FROM fact_claim_payout AS payout
    LEFT JOIN statuses
        ON statuses.claim_reference = payout.claim_reference AND transition_ts <= transaction_ts
    GROUP BY ALL
)
SELECT
    histories.claim_reference, payment_sequence, transaction_ts, payout_status,
    transition_ts AS status_ts, status_category, status_label,
    (payout_status ILIKE '%completed%' AND NOT was_settled) IS TRUE AS paid_before_settled
FROM histories
LEFT JOIN statuses USING (place)
