-- USD total per day of payment; unpaid rows left out; 0.0 when a day has no amount.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p)
SELECT CAST(paid_at AS DATE) AS date, coalesce(CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_paid_usd
FROM e WHERE paid_at IS NOT NULL GROUP BY 1
