-- Payments on which the elapsed and calendar delay rules disagree.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments), d AS (
  SELECT payment_id, customer_id, due_date, paid_at, CAST(coalesce(floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400000000.0), 0) AS BIGINT) AS delay_elapsed, CAST(date_diff('day', CAST(due_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) AS delay_calendar FROM p)
SELECT payment_id, customer_id, due_date, paid_at, delay_elapsed, delay_calendar,
       delay_elapsed > 0 AS late_elapsed, coalesce(delay_calendar > 0, false) AS late_calendar
FROM d
WHERE delay_elapsed IS DISTINCT FROM CAST(delay_calendar AS BIGINT)
   OR (delay_elapsed > 0) <> coalesce(delay_calendar > 0, false)
