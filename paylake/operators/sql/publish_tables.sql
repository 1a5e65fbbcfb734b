-- Stored row counts of the published bundle.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers UNION ALL
SELECT 'payments', CAST(count(*) AS BIGINT) FROM payments
