-- One row per customer with elapsed metrics, churn status and habit profile (NULL without payments).
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(coalesce(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0), 0) AS BIGINT) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         coalesce(CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_paid_usd
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id),
l AS (SELECT customer_id, max(paid_at) AS last_paid_at FROM p WHERE customer_id IS NOT NULL GROUP BY 1),
ch AS (SELECT customer_id, channel, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
rc AS (SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS r FROM ch),
hr AS (SELECT customer_id, hour(paid_at) AS h, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY ALL),
rh AS (SELECT customer_id, h, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, h) AS r FROM hr)
SELECT c.customer_id, c.name, c.email, CAST(m.total_payments AS BIGINT) AS total_payments, m.total_paid_usd,
       CAST(m.avg_delay AS DOUBLE) AS avg_delay,
       CASE WHEN m.total_payments = 0 THEN NULL ELSE CAST(m.late_count AS DOUBLE) / m.total_payments END AS late_ratio,
       l.last_paid_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(l.last_paid_at)) / 86400000000.0) AS BIGINT) AS days_since_last_payment,
       CASE WHEN m.customer_id IS NULL THEN NULL
            ELSE coalesce(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(l.last_paid_at)) / 86400000000.0) > 45, false) END AS potential_churn,
       CASE WHEN m.customer_id IS NULL THEN NULL ELSE coalesce(rc.channel, 'unknown') END AS preferred_channel,
       CASE WHEN m.customer_id IS NULL THEN NULL ELSE CAST(coalesce(rh.h, -1) AS INTEGER) END AS preferred_hour
FROM customers c
LEFT JOIN m ON c.customer_id = m.customer_id
LEFT JOIN l ON c.customer_id = l.customer_id
LEFT JOIN rc ON c.customer_id = rc.customer_id AND rc.r = 1
LEFT JOIN rh ON c.customer_id = rh.customer_id AND rh.r = 1
