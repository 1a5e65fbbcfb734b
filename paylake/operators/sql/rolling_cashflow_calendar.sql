-- Daily USD totals under the calendar rules (a NULL day first) with a seven-row mean of non-NULL totals.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), e AS (SELECT *, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p),
d AS (SELECT CAST(paid_at AS DATE) AS payment_day, CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_paid_usd
      FROM e GROUP BY 1)
SELECT payment_day, total_paid_usd,
       CAST(sum(CAST(total_paid_usd AS DECIMAL(18,2))) OVER w AS DOUBLE) / nullif(count(total_paid_usd) OVER w, 0) AS rolling_7d_avg
FROM d WINDOW w AS (ORDER BY payment_day ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY payment_day ASC NULLS FIRST
