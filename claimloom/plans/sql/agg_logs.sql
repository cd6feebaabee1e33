-- Gaps are held as whole ten-millionths of a day, so both roundings are exact.
-- uses: marked_log
WITH gaps AS (
    SELECT
        *,
        epoch(date_trunc('second', transition_ts))::HUGEINT AS second_no,
        second_no - lag(second_no) OVER (PARTITION BY claim_id ORDER BY transition_ts) AS seconds,
        (seconds * 10000000 + 43200) // 86400 AS ticks
    FROM marked_log
)
SELECT
    claim_id,
    first_transition_ts: min(transition_ts),
    last_transition_ts: max(transition_ts),
    reached_approved_flag: bool_or(marks_approved)::INTEGER,
    reached_approve_flag_first_ts: min(transition_ts) FILTER (marks_approved),
    reached_settled_flag: bool_or(marks_settled)::INTEGER,
    reached_settled_flag_first_ts: min(transition_ts) FILTER (marks_settled),
    reached_payment_complete_flag: bool_or(marks_paid)::INTEGER,
    reached_payment_complete_flag_first_ts: min(transition_ts) FILTER (marks_paid),
    avg_days_between_steps:
        ((sum(ticks) + 50000 * count(ticks)) // nullif(100000 * count(ticks), 0))::DOUBLE / 100,
    total_steps_count: count(*)::INTEGER,
    cnt_action_required_status: count(*) FILTER (marks_action),
    cnt_doc_missing_status: count(*) FILTER (marks_document)
FROM gaps
GROUP BY claim_id
