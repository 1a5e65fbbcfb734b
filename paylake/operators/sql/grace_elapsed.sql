-- Every payment with delay, USD amount, grace days (mean delay, half to even) and the post-grace flag.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(coalesce(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0), 0) AS BIGINT) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         coalesce(CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_paid_usd
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id), g AS (
  SELECT e.*, CAST(round_even(coalesce(m.avg_delay, 0.0), 0) AS BIGINT) AS grace_days
  FROM e LEFT JOIN m ON e.customer_id = m.customer_id)
SELECT payment_id, customer_id, due_date, paid_at, amount, currency, status, channel, created_at,
       delay_days, delay_days > 0 AS is_late, amount_usd, grace_days,
       CAST(due_date + grace_days * INTERVAL 1 DAY AS TIMESTAMP) AS custom_due_date,
       coalesce(paid_at > due_date + grace_days * INTERVAL 1 DAY, false) AS is_late_post_grace
FROM g
