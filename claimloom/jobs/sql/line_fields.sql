-- One row per accepted line and declared field, read as text, as a time and as an amount.
-- uses: judged_lines
WITH split AS (
    SELECT
        *,
        fields: regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        field_no: unnest(range(1, width + 1))::INTEGER
    FROM judged_lines
    WHERE verdict = 'accepted'
)
SELECT
    line_id, feed, file_name, field_no,
    field_count: len(fields)::INTEGER,
    declared_type: CASE
        WHEN feed = 'claims' THEN if(field_no >= 7, 'date', 'string')
        WHEN field_no = 3 THEN 'timestamp'
        WHEN feed = 'claim_payouts' AND field_no = 6 THEN 'double'
        ELSE 'string'
    END,
    field: fields[field_no],
    as_text: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''),
    bare: trim(as_text, ' '),
    as_time: if(
        bare NOT LIKE '0000%' AND regexp_full_match(
            bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?'
        ),
        try_cast(rtrim(bare, 'Z') AS TIMESTAMP),
        NULL
    ),
    as_amount: if(
        regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(bare AS DOUBLE)),
        try_cast(bare AS DOUBLE),
        NULL
    ),
    is_unreadable: as_text IS NOT NULL AND declared_type <> 'string'
        AND if(declared_type = 'double', as_amount IS NULL, as_time IS NULL)
FROM split
