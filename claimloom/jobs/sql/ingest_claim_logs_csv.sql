-- uses: typed_lines
SELECT
    line_id,
    claim_id: texts[1],
    claim_reference: texts[2],
    transition_ts: times[3],
    TransitionType: texts[4],
    status_category: texts[5],
    status_label: texts[6],
    field_count, unreadable_values
FROM typed_lines
WHERE feed = 'claim_logs'
