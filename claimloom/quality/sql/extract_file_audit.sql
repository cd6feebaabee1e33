-- uses: judged_lines, typed_lines
SELECT
    feed, file_name,
    header_ok: bool_or(line_no = 1 AND lower(line_text) = header),
    total_lines: count(*),
    skipped_lines: count(*) FILTER (verdict = 'skipped'),
    quarantined_lines: count(*) FILTER (verdict = 'quarantined'),
    accepted_rows: count(*) FILTER (verdict = 'accepted'),
    misshapen_rows: count(*) FILTER (field_count <> width),
    unreadable_rows: count(*) FILTER (unreadable_values > 0),
    repeated_rows: accepted_rows - count(DISTINCT line_text) FILTER (verdict = 'accepted')
FROM judged_lines
LEFT JOIN typed_lines USING (line_id, feed)
GROUP BY feed, file_name
