-- One row per accepted line with its fields in lists.
-- uses: line_fields
SELECT
    line_id, feed, field_count,
    texts: list(as_text ORDER BY field_no),
    times: list(as_time ORDER BY field_no),
    amounts: list(as_amount ORDER BY field_no),
    unreadable_values: (count(*) FILTER (is_unreadable))::INTEGER
FROM line_fields
GROUP BY line_id, feed, field_count
