-- Number of payment rows (or ids) breaking each data rule.
WITH k AS (SELECT customer_id FROM customers),
r AS (SELECT p.*, p.customer_id IN (SELECT customer_id FROM k) AS known FROM payments p),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM payments)),
ids AS (SELECT count(*) AS n FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
c AS (SELECT count(*) AS rows_,
        count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
        count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT known) AS unknown_customer,
        count(*) FILTER (WHERE paid_at IS NULL) AS null_paid_at,
        count(*) FILTER (WHERE paid_at < due_date) AS paid_before_due,
        count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount,
        count(*) FILTER (WHERE currency IS NULL OR currency NOT IN ('USD', 'EUR', 'MAD')) AS unknown_currency,
        count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) AS unknown_status,
        count(*) FILTER (WHERE channel IS NULL) AS null_channel
      FROM r)
SELECT name AS "check", CAST(v AS BIGINT) AS row_count FROM (
  SELECT 'rows' AS name, rows_ AS v FROM c UNION ALL
  SELECT 'null_customer_id', null_customer_id FROM c UNION ALL
  SELECT 'unknown_customer', unknown_customer FROM c UNION ALL
  SELECT 'null_paid_at', null_paid_at FROM c UNION ALL
  SELECT 'paid_before_due', paid_before_due FROM c UNION ALL
  SELECT 'null_amount', null_amount FROM c UNION ALL
  SELECT 'unknown_currency', unknown_currency FROM c UNION ALL
  SELECT 'unknown_status', unknown_status FROM c UNION ALL
  SELECT 'null_channel', null_channel FROM c UNION ALL
  SELECT 'repeated_rows', c.rows_ - d.n FROM c, d UNION ALL
  SELECT 'repeated_payment_ids', n FROM ids)
