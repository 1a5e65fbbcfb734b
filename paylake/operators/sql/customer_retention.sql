-- Customers who first paid in the same month, and how many of them pay in each month since.
WITH p AS (SELECT DISTINCT customer_id, year(paid_at) * 12 + month(paid_at) AS m FROM payments WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first FROM p GROUP BY customer_id),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT printf('%04d-%02d', (first - 1) // 12, (first - 1) % 12 + 1) AS cohort, CAST(m - first AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM p JOIN f USING (customer_id) JOIN s USING (first) GROUP BY first, m, cohort_size
