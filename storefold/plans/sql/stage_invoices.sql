SELECT id AS invoice_id, customer_id, subscription_id,
       CAST(CAST(amount_due AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_due,
       CAST(CAST(amount_paid AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_paid,
       CAST(CAST(amount_remaining AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_remaining,
       status AS invoice_status, currency, created AS created_at, period_start, period_end, due_date, paid_at,
       _fivetran_synced AS _loaded_at
FROM invoices
