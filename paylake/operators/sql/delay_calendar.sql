-- Delay as a difference of calendar dates (NULL when unpaid) and the 0/1 late flag.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments)
SELECT payment_id, customer_id, due_date, paid_at, CAST(date_diff('day', CAST(due_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) AS delay_days,
       CASE WHEN CAST(date_diff('day', CAST(due_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) > 0 THEN 1 ELSE 0 END AS is_late FROM p
