-- Latest payment per customer, whole elapsed days to 2026-01-01 and the flag above 45 days.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), l AS (SELECT customer_id, max(paid_at) AS paid_at FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, paid_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(paid_at)) / 86400000000.0) AS BIGINT) AS days_since_last_payment,
       coalesce(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(paid_at)) / 86400000000.0) > 45, false) AS potential_churn
FROM l
