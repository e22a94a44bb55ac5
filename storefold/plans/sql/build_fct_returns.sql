WITH ids AS (SELECT id FROM shop_customers UNION SELECT id FROM pay_customers),
loads AS (
    SELECT *, amount_refunded - coalesce(lag(amount_refunded) OVER (PARTITION BY id ORDER BY _fivetran_synced), 0) AS change
    FROM (SELECT DISTINCT * FROM payments WHERE amount_refunded IS NOT NULL)
)
SELECT l.id AS payment_id, CASE WHEN ids.id IS NOT NULL THEN md5(CAST(l.customer_id AS VARCHAR)) END AS customer_key, l.customer_id, l.invoice_id,
       CAST(l._fivetran_synced AS DATE) AS refund_date_key, CAST(CAST(l.change AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS refund_amount,
       CAST(CAST(l.amount_refunded AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS refunded_total, l.amount_refunded >= l.amount AS is_full_refund,
       l.created AS charged_at, l._fivetran_synced AS _loaded_at
FROM loads l LEFT JOIN ids ON ids.id = l.customer_id
WHERE l.change <> 0
