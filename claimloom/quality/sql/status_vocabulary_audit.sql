-- uses: marked_log, terminal_categories
SELECT
    status_category, status_label,
    row_count: count(*),
    claims: count(DISTINCT claim_id),
    first_seen_ts: min(transition_ts),
    last_seen_ts: max(transition_ts),
    category_class: CASE
        WHEN lower(status_category) IN (FROM terminal_categories) THEN 'terminal'
        WHEN lower(status_category) IN (
            'submitted', 'under assessment', 'action required', 'processing', 'payment processing',
            'payment complete'
        ) THEN 'active'
        ELSE 'unknown'
    END,
    bool_or(COLUMNS('^marks_'))
FROM marked_log
GROUP BY status_category, status_label
