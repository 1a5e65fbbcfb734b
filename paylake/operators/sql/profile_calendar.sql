-- Mean USD amount, top channel and lower-median hour of payment per customer.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), b AS (SELECT *, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM p),
ch AS (SELECT customer_id, channel, count(*) AS n FROM b WHERE customer_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
rc AS (SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS r FROM ch),
a AS (SELECT customer_id,
             CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(amount_usd), 0) AS avg_payment_value,
             CAST(quantile_disc(hour(paid_at), 0.5) AS INTEGER) AS most_common_payment_hour
      FROM b WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, a.avg_payment_value, rc.channel, a.most_common_payment_hour
FROM a LEFT JOIN rc ON a.customer_id = rc.customer_id AND rc.r = 1
