-- Known customers silent for more than 45 whole days before 2026-01-01, longest silence first.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), l AS (SELECT customer_id, max(paid_at) AS paid_at FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id),
k AS (SELECT customer_id, CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(paid_at)) / 86400000000.0) AS BIGINT) AS days FROM l)
SELECT c.name, k.days AS days_since_last_payment, true AS potential_churn
FROM k JOIN customers c ON k.customer_id = c.customer_id
WHERE k.days > 45
ORDER BY k.days DESC, k.customer_id
