-- Mean raw amount, modal channel ('unknown' if none) and modal hour (-1 if none); ties to the smallest.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), ch AS (SELECT customer_id, channel, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
rc AS (SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS r FROM ch),
hr AS (SELECT customer_id, hour(paid_at) AS h, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY ALL),
rh AS (SELECT customer_id, h, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, h) AS r FROM hr),
a AS (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) / count(amount) AS avg_amount
      FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, a.avg_amount, coalesce(rc.channel, 'unknown') AS preferred_channel,
       CAST(coalesce(rh.h, -1) AS INTEGER) AS preferred_hour
FROM a LEFT JOIN rc ON a.customer_id = rc.customer_id AND rc.r = 1
       LEFT JOIN rh ON a.customer_id = rh.customer_id AND rh.r = 1
