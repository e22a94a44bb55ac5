WITH inv AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), linked AS (
    SELECT invoice_id, count(*) AS n, count(*) FILTER (WHERE status = 'succeeded') AS ok,
           coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS ok_cents
    FROM charges WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.id AS invoice_id, i.status AS invoice_status,
       CAST(CAST(i.amount_due AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_due,
       CAST(CAST(i.amount_paid AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_paid,
       CAST(coalesce(l.n, 0) AS BIGINT) AS charges,
       CAST(CAST(coalesce(l.ok_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS charged_succeeded,
       CAST(CAST(i.amount_paid - coalesce(l.ok_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS difference,
       (i.amount_paid - coalesce(l.ok_cents, 0) <> 0)
       OR (i.status = 'paid' AND coalesce(l.ok, 0) = 0)
       OR (i.status <> 'paid' AND coalesce(l.ok, 0) > 0) AS mismatch
FROM inv i LEFT JOIN linked l ON l.invoice_id = i.id
