-- Payment messages that cannot go to bronze as they are, with their text and the reason.
WITH r AS (SELECT topic, "partition", "offset", decode(value) AS t FROM payment_events),
o AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS o FROM r)
SELECT topic, "partition", "offset", t AS value,
       CASE WHEN o IS NULL THEN 'unreadable' ELSE 'bad_field' END AS reason
FROM o WHERE o IS NULL OR (json_type(o, '$.amount') IS NOT NULL AND json_type(o, '$.amount') <> 'NULL' AND json_type(o, '$.amount') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')) OR (json_type(o, '$.due_date') IS NOT NULL AND json_type(o, '$.due_date') <> 'NULL' AND (CASE WHEN json_type(o, '$.due_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.due_date'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.due_date') AS TIMESTAMP) END) IS NULL) OR (json_type(o, '$.paid_at') IS NOT NULL AND json_type(o, '$.paid_at') <> 'NULL' AND (CASE WHEN json_type(o, '$.paid_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.paid_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.paid_at') AS TIMESTAMP) END) IS NULL) OR (json_type(o, '$.created_at') IS NOT NULL AND json_type(o, '$.created_at') <> 'NULL' AND (CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMP) END) IS NULL)
