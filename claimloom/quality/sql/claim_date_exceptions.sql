-- uses: claim_rows
WITH misses AS (
    SELECT
        claim_id, claim_reference, insurance_vertical,
        policy_reversed: policy_start_date - policy_end_date,
        loss_after_report: loss_date - reported_date,
        loss_before_cover: policy_start_date - loss_date,
        loss_after_cover: loss_date - policy_end_date,
        report_before_cover: policy_start_date - reported_date,
        report_after_cover: reported_date - policy_end_date
    FROM claim_rows
)
SELECT claim_id, claim_reference, insurance_vertical, rule_name, days_off::INTEGER AS days_off
FROM misses UNPIVOT (days_off FOR rule_name IN (COLUMNS('^(policy|loss|report)_')))
WHERE days_off > 0
UNION ALL
SELECT claim_id, claim_reference, insurance_vertical, 'date_missing', NULL
FROM claim_rows
WHERE list_count([reported_date, loss_date, policy_start_date, policy_end_date]) < 4
