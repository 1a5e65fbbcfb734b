-- Payments whose non-NULL customer_id matches no customer.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, status, channel, created_at FROM payments)
SELECT payment_id, customer_id, due_date, amount, currency, status FROM p
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
