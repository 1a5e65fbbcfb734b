-- Calendar habit profiles over the parsed payment messages.
WITH b AS (
  SELECT json_extract_string(o, '$.payment_id') AS payment_id, json_extract_string(o, '$.customer_id') AS customer_id,
         CASE WHEN json_type(o, '$.due_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.due_date'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.due_date') AS TIMESTAMP) END AS due_date, CASE WHEN json_type(o, '$.paid_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.paid_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.paid_at') AS TIMESTAMP) END AS paid_at, CASE WHEN json_type(o, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND NOT isnan(CAST(json_extract(o, '$.amount') AS DOUBLE)) THEN CAST(json_extract(o, '$.amount') AS DOUBLE) END AS amount,
         json_extract_string(o, '$.currency') AS currency, json_extract_string(o, '$.status') AS status, json_extract_string(o, '$.channel') AS channel,
         CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) END AS created_at
  FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS o FROM (SELECT decode(value) AS t FROM payment_events))), p AS (SELECT *, CAST(printf('%.2f', amount * CASE currency WHEN 'USD' THEN 1.0::DOUBLE WHEN 'EUR' THEN 1.1::DOUBLE WHEN 'MAD' THEN 0.10::DOUBLE ELSE 1.0::DOUBLE END) AS DOUBLE) AS amount_usd FROM b),
ch AS (SELECT customer_id, channel, count(*) AS n FROM p WHERE customer_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
rc AS (SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS r FROM ch),
a AS (SELECT customer_id,
             CAST(sum(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(amount_usd), 0) AS avg_payment_value,
             CAST(quantile_disc(hour(paid_at), 0.5) AS INTEGER) AS most_common_payment_hour
      FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, a.avg_payment_value, rc.channel, a.most_common_payment_hour
FROM a LEFT JOIN rc ON a.customer_id = rc.customer_id AND rc.r = 1
