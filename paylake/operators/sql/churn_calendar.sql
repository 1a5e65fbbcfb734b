-- Latest payment per customer (NULL customer grouped), calendar days to 2026-01-01, 0/1 flag above 30.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), l AS (SELECT customer_id, max(paid_at) AS last_payment_date FROM p GROUP BY customer_id)
SELECT customer_id, last_payment_date,
       CAST(date_diff('day', CAST(last_payment_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since_last_payment,
       CASE WHEN date_diff('day', CAST(last_payment_date AS DATE), DATE '2026-01-01') > 30 THEN 1 ELSE 0 END AS is_churn_risk
FROM l
