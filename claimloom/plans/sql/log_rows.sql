-- The status log under the library's column names, with times as UTC clock readings.
SELECT * REPLACE (
    make_timestamp(epoch_us(transition_ts)) AS transition_ts,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM raw_claim_logs AS renamed (
    claim_id, claim_reference, transition_ts, TransitionType, status_category, status_label,
    received_at
)
