-- Each payment's latest version, if open at 2026-01-01 (unpaid or paid later) by whole days overdue, with exact USD totals.
WITH v AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
                  currency, status, channel, created_at FROM payments),
r AS (SELECT *, row_number() OVER (
        PARTITION BY payment_id
        ORDER BY paid_at IS NOT NULL DESC, paid_at DESC NULLS LAST, coalesce(status = 'completed', false) DESC,
                 status DESC NULLS LAST, customer_id DESC NULLS LAST, due_date DESC NULLS LAST, amt DESC NULLS LAST,
                 currency DESC NULLS LAST, channel DESC NULLS LAST, created_at DESC NULLS LAST) AS k FROM v),
p AS (SELECT * FROM r WHERE k = 1 AND ( paid_at IS NULL OR paid_at > TIMESTAMP '2026-01-01 00:00:00')),
e AS (SELECT CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(due_date)) / 86400000000.0) AS BIGINT) AS days,
             CAST(printf('%.2f', amt * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE
                  WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS usd FROM p),
b AS (SELECT CASE WHEN days < 0 THEN 'not_due' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
                  WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket, usd FROM e),
names AS (SELECT * FROM (VALUES ('not_due', 0), ('0-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4)) t(bucket, o))
SELECT n.bucket, CAST(count(b.bucket) AS BIGINT) AS open_payments,
       coalesce(CAST(sum(CAST(b.usd AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS open_usd
FROM names n LEFT JOIN b ON n.bucket = b.bucket GROUP BY n.bucket, n.o ORDER BY n.o
