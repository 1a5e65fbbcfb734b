-- One row per payment_id: latest paid_at (missing counts as earliest), then status 'completed', then largest columns.
WITH p AS (SELECT payment_id, customer_id, due_date, paid_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
                  currency, status, channel, created_at FROM payments),
r AS (SELECT *, row_number() OVER (
        PARTITION BY payment_id
        ORDER BY paid_at IS NOT NULL DESC, paid_at DESC NULLS LAST, coalesce(status = 'completed', false) DESC,
                 customer_id DESC NULLS LAST, due_date DESC NULLS LAST, amount DESC NULLS LAST,
                 currency DESC NULLS LAST, status DESC NULLS LAST, channel DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS k
      FROM p)
SELECT payment_id, customer_id, due_date, paid_at, amount, currency, status, channel, created_at FROM r WHERE k = 1
