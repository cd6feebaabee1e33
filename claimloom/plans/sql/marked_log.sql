-- Log rows with the keyword rules that they trigger.
-- uses: log_rows
SELECT
    * EXCLUDE (category_text, label_text),
    contains(label_text, 'approve') AS marks_approved,
    contains(category_text, 'settled') AS marks_settled,
    contains(category_text, 'payment complete') OR contains(label_text, 'paid') AS marks_paid,
    category_text = 'action required' AS marks_action,
    regexp_matches(label_text, 'document|missing') AS marks_document
FROM (
    SELECT
        *,
        lower(ifnull(status_category, '')) AS category_text,
        lower(ifnull(status_label, '')) AS label_text
    FROM log_rows
)
