-- Most used non-NULL channel per customer and its count; ties to the smallest; NULL and 0 if none.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), ch AS (SELECT customer_id, channel, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
rankch AS (SELECT customer_id, channel, n, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS r FROM ch),
cust AS (SELECT DISTINCT customer_id FROM p WHERE customer_id IS NOT NULL)
SELECT c.customer_id, r.channel, CAST(coalesce(r.n, 0) AS BIGINT) AS count
FROM cust c LEFT JOIN rankch r ON c.customer_id = r.customer_id AND r.r = 1
