-- Expected USD per day of payments open on 2026-01-01, each as late as its customer usually pays.
WITH v AS (SELECT * FROM (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments)
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY paid_at DESC NULLS LAST, coalesce(status = 'completed', false) DESC,
    customer_id DESC NULLS LAST, due_date DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
    status DESC NULLS LAST, channel DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
u AS (SELECT customer_id, CAST(round_even(avg(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0)), 0) AS INTEGER) AS usual
      FROM v WHERE paid_at < TIMESTAMP '2026-01-01' GROUP BY customer_id),
o AS (SELECT CAST(v.due_date AS DATE) + coalesce(u.usual, 0) AS day,
             CAST(printf('%.2f', amount * CASE currency WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DECIMAL(18,2)) AS usd
      FROM v LEFT JOIN u ON v.customer_id = u.customer_id WHERE v.paid_at IS NULL OR v.paid_at >= TIMESTAMP '2026-01-01')
SELECT CASE WHEN day >= DATE '2026-01-01' THEN day END AS day, count(*) AS expected_payments, coalesce(CAST(sum(usd) AS DOUBLE), 0.0) AS expected_usd
FROM o GROUP BY 1
