-- uses: log_rows
SELECT
    * EXCLUDE (received_at),
    copies: count(*),
    first_received_at: min(received_at),
    last_received_at: max(received_at)
FROM log_rows
GROUP BY ALL
