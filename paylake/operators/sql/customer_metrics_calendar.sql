-- Per-customer metrics under the calendar rules; the NULL customer is its own group.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(date_diff('day', CAST(due_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_paid_usd
  FROM e GROUP BY customer_id)
SELECT customer_id, CAST(avg_delay AS DOUBLE) AS avg_delay, max_delay, CAST(total_payments AS BIGINT) AS total_payments, CAST(late_count AS BIGINT) AS late_count, total_paid_usd, CASE WHEN total_payments = 0 THEN NULL ELSE CAST(late_count AS DOUBLE) / total_payments END AS late_ratio FROM m
