-- received_at is never null, so it adds no null cells to the raw tables.
-- uses: fact_claim, fact_claim_payout, kpi_step_timing, kpi_workflow_efficiency
-- uses: kpi_bottleneck_analysis, kpi_friction_correlation, kpi_summary_dashboard
WITH measured (relation, column_count, row_count, filled) AS (
    SELECT 'raw_claims', 10, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM raw_claims
    UNION ALL
    SELECT 'raw_claim_logs', 6, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM raw_claim_logs
    UNION ALL
    SELECT 'raw_claim_payouts', 6, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM raw_claim_payouts
    UNION ALL
    SELECT 'fact_claim', 13, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM fact_claim
    UNION ALL
    SELECT 'fact_claim_status', 10, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM fact_claim_status
    UNION ALL
    SELECT 'fact_claim_payout', 7, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM fact_claim_payout
    UNION ALL
    SELECT 'agg_logs', 13, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM agg_logs
    UNION ALL
    SELECT 'agg_payout', 14, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM agg_payout
    UNION ALL
    SELECT 'int_claim_master', 35, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM int_claim_master
    UNION ALL
    SELECT 'kpi_step_timing', 8, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM kpi_step_timing
    UNION ALL
    SELECT 'kpi_workflow_efficiency', 6, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM kpi_workflow_efficiency
    UNION ALL
    SELECT 'kpi_bottleneck_analysis', 7, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM kpi_bottleneck_analysis
    UNION ALL
    SELECT 'kpi_friction_correlation', 6, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM kpi_friction_correlation
    UNION ALL
    SELECT 'kpi_summary_dashboard', 11, count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM kpi_summary_dashboard
)
SELECT
    relation, row_count, column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM measured
