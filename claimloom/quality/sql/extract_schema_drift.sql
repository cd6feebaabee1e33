-- uses: line_fields
SELECT
    feed, file_name, field_no,
    filled_values: count(as_text),
    inferred_type: CASE filled_values
        WHEN 0 THEN 'empty'
        WHEN count(as_amount) THEN 'double'
        WHEN count(as_time) FILTER (length(bare) = 10) THEN 'date'
        WHEN count(as_time) THEN 'timestamp'
        ELSE 'string'
    END,
    declared_type,
    drifted: inferred_type NOT IN ('empty', declared_type)
FROM line_fields
GROUP BY feed, file_name, field_no, declared_type
