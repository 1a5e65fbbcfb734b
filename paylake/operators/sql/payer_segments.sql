-- Customers by mean delay: early (<= 0), on time (0, 5], chronically late (> 5), with shares.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(coalesce(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0), 0) AS BIGINT) AS delay_days, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p), m AS (
  SELECT customer_id, avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
         count(payment_id) AS total_payments, count(*) FILTER (WHERE delay_days > 0) AS late_count,
         coalesce(CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_paid_usd
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id), s AS (
  SELECT count(*) FILTER (WHERE avg_delay <= 0) AS early_payers,
         count(*) FILTER (WHERE avg_delay > 0 AND avg_delay <= 5) AS on_time,
         count(*) FILTER (WHERE avg_delay > 5) AS chronically_late,
         count(*) AS total_customers FROM m)
SELECT CAST(early_payers AS BIGINT) AS early_payers, CAST(on_time AS BIGINT) AS on_time,
       CAST(chronically_late AS BIGINT) AS chronically_late, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(round(CAST(CAST(100.0::DOUBLE * early_payers / nullif(total_customers, 0) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) AS pct_early,
       CAST(round(CAST(CAST(100.0::DOUBLE * on_time / nullif(total_customers, 0) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) AS pct_on_time,
       CAST(round(CAST(CAST(100.0::DOUBLE * chronically_late / nullif(total_customers, 0) AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) AS pct_late
FROM s
