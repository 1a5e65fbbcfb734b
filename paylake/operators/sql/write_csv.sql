-- The customer CSV read back as text, timestamps with six fraction digits.
SELECT customer_id, name, email, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at FROM customers
