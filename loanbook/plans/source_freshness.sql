-- Age of each raw table's newest load at {now}, warn after {warn_seconds}s, error after {error_seconds}s.
WITH m AS (
    SELECT 'raw_loans' AS table_name, max(loaded_at) AS max_loaded_at FROM raw_loans
    UNION ALL SELECT 'raw_payments', max(loaded_at) FROM raw_payments
    UNION ALL SELECT 'raw_customers', max(loaded_at) FROM raw_customers
), a AS (
    SELECT table_name, max_loaded_at,
           trunc(epoch_us(TIMESTAMP '{now}' - max_loaded_at) / 1000000)::BIGINT AS age_seconds
    FROM m
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age_seconds > {error_seconds} THEN 'error'
            WHEN age_seconds > {warn_seconds} THEN 'warn' ELSE 'pass' END AS status
FROM a
