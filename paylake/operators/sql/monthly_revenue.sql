-- USD revenue of payments with status exactly 'completed' per month paid, NULL month first.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p)
SELECT strftime(paid_at, '%Y-%m') AS month, CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM e WHERE status = 'completed' GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
