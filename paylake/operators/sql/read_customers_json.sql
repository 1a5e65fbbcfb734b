-- Customers from the JSON-array documents, one row per array element.
WITH el AS (SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS o FROM customer_snapshots)
SELECT json_extract_string(o, '$.customer_id') AS customer_id, json_extract_string(o, '$.name') AS name, json_extract_string(o, '$.email') AS email,
       CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) END AS created_at
FROM el
