-- Customer table merged with the latest announcement per customer (NULL fields included).
WITH ce AS (
  SELECT json_extract_string(o, '$.customer_id') AS customer_id, json_extract_string(o, '$.name') AS name, json_extract_string(o, '$.email') AS email,
         CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) END AS created_at, o, "timestamp" AS ts, "partition" AS part, "offset" AS off
  FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS o, "timestamp", "partition", "offset" FROM (SELECT decode(value) AS t, "timestamp", "partition", "offset" FROM customer_events))), k AS (SELECT * FROM ce WHERE customer_id IS NOT NULL),
latest AS (SELECT customer_id, name, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, part DESC, off DESC) AS r FROM k) WHERE r = 1)
SELECT l.customer_id, l.name, l.email, l.created_at FROM latest l
UNION ALL
SELECT c.customer_id, c.name, c.email, c.created_at FROM customers c
WHERE c.customer_id NOT IN (SELECT customer_id FROM latest)
