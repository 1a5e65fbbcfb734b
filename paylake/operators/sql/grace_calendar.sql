-- Customer mean calendar delay per payment, date-valued personal due date and 0/1 flag.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(date_diff('day', CAST(due_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_paid_usd
  FROM e GROUP BY customer_id), j AS (
  SELECT e.customer_id, e.payment_id, e.due_date, e.paid_at, e.amount, e.currency, e.status, e.channel, e.created_at,
         e.delay_days, CASE WHEN e.delay_days > 0 THEN 1 ELSE 0 END AS is_late, e.amount_usd,
         CAST(m.avg_delay AS DOUBLE) AS avg_delay, m.max_delay, CAST(m.total_payments AS BIGINT) AS total_payments,
         CAST(m.late_count AS BIGINT) AS late_count, m.total_paid_usd,
         CASE WHEN m.total_payments = 0 THEN NULL ELSE CAST(m.late_count AS DOUBLE) / m.total_payments END AS late_ratio,
         CAST(CAST(e.due_date AS DATE) + CAST(trunc(m.avg_delay) AS INTEGER) AS DATE) AS custom_due_date
  FROM e JOIN m ON e.customer_id = m.customer_id
  WHERE e.customer_id IS NOT NULL)
SELECT payment_id, customer_id, due_date, paid_at, avg_delay, custom_due_date,
       CASE WHEN CAST(paid_at AS DATE) > custom_due_date THEN 1 ELSE 0 END AS is_late_post_grace FROM j
