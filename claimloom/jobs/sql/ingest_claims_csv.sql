-- uses: typed_lines
SELECT
    line_id,
    claim_id: texts[1],
    claim_reference: texts[2],
    quote_id: texts[3],
    insurance_vertical: texts[4],
    claim_status: texts[5],
    claim_type_category: texts[6],
    reported_date: times[7]::DATE,
    loss_date: times[8]::DATE,
    policy_start_date: times[9]::DATE,
    policy_end_date: times[10]::DATE,
    field_count, unreadable_values
FROM typed_lines
WHERE feed = 'claims'
