WITH charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), inv AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), ids AS (SELECT id FROM shop_customers UNION SELECT id FROM pay_customers)
SELECT c.id AS payment_id, CASE WHEN ids.id IS NOT NULL THEN md5(CAST(c.customer_id AS VARCHAR)) END AS customer_key,
       c.customer_id, c.invoice_id, CAST(c.created AS DATE) AS payment_date_key,
       CAST(CAST(c.amount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount,
       CAST(CAST(c.amount_refunded AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_refunded,
       CAST(CAST(c.amount - c.amount_refunded AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_amount,
       c.status AS payment_status, inv.status AS invoice_status,
       c.status = 'succeeded' AS is_successful, c.amount_refunded > 0 AS has_refund,
       c.created AS created_at, c._fivetran_synced AS _loaded_at
FROM charges c LEFT JOIN inv ON inv.id = c.invoice_id LEFT JOIN ids ON ids.id = c.customer_id
