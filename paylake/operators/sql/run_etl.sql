-- Stored row counts of the six elapsed tables.
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payments UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT) FROM customers UNION ALL
SELECT 'metrics', CAST(count(DISTINCT customer_id) AS BIGINT) FROM payments UNION ALL
SELECT 'churn', CAST(count(DISTINCT customer_id) AS BIGINT) FROM payments UNION ALL
SELECT 'profiles', CAST(count(DISTINCT customer_id) AS BIGINT) FROM payments UNION ALL
SELECT 'forecast', CAST(count(DISTINCT CAST(paid_at AS DATE)) AS BIGINT) FROM payments
