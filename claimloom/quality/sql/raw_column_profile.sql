WITH cells AS (
    SELECT 'raw_claims' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_claims)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_claim_logs', *
    FROM (
        SELECT * EXCLUDE (received_at)
            REPLACE (make_timestamp(epoch_us(transitiondate))::VARCHAR AS transitiondate)
        FROM raw_claim_logs
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_claim_payouts', *
    FROM (
        SELECT * EXCLUDE (received_at) REPLACE (
            make_timestamp(epoch_us(transactiondate))::VARCHAR AS transactiondate,
            -- As text, -0.0 would differ from 0.0.
            if(payoutamount = 0, 0, payoutamount)::VARCHAR AS payoutamount
        )
        FROM raw_claim_payouts
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
), declared AS (
    SELECT 'raw_claims' AS table_name, column_name, column_type FROM (DESCRIBE raw_claims)
    UNION ALL
    SELECT 'raw_claim_logs', column_name, column_type FROM (DESCRIBE raw_claim_logs)
    UNION ALL
    SELECT 'raw_claim_payouts', column_name, column_type FROM (DESCRIBE raw_claim_payouts)
)
SELECT
    table_name, column_name,
    row_count: ifnull(sum(copies), 0)::BIGINT,
    null_count: ifnull(sum(copies) FILTER (cell IS NULL), 0)::BIGINT,
    distinct_count: count(cell),
    top_count: ifnull(max(copies) FILTER (cell IS NOT NULL), 0),
    blank_count: if(
        column_type = 'VARCHAR', ifnull(sum(copies) FILTER (trim(cell, ' ') = ''), 0)::BIGINT, NULL
    ),
    max_length: (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER,
    first_day: (min(cell[:10]) FILTER (column_name LIKE '%date'))::DATE,
    last_day: (max(cell[:10]) FILTER (column_name LIKE '%date'))::DATE
FROM declared
LEFT JOIN counted USING (table_name, column_name)
WHERE column_name <> 'received_at'
GROUP BY table_name, column_name, column_type
