-- Every known customer's mean delay (2 places) and late percentage (1 place), halves away from zero.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(coalesce(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0), 0) AS BIGINT) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         coalesce(CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_paid_usd
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.name,
       CAST(round(CAST(CAST(CAST(sum_d AS DOUBLE) / n AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_delay_days,
       CAST(m.total_payments AS BIGINT) AS total_payments, CAST(m.late_count AS BIGINT) AS late_count,
       CASE WHEN m.total_payments = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(100.0::DOUBLE * m.late_count / m.total_payments AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) END AS late_percent
FROM m JOIN customers c ON m.customer_id = c.customer_id
JOIN (SELECT customer_id, sum(delay_days) AS sum_d, count(*) AS n FROM e WHERE customer_id IS NOT NULL GROUP BY 1) s
  ON s.customer_id = m.customer_id
ORDER BY avg_delay_days DESC, m.customer_id
