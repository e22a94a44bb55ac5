WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), ids AS (SELECT id FROM shop_customers UNION SELECT id FROM pay_customers),
listed AS (SELECT DISTINCT id, handle FROM shop_products WHERE handle IN (SELECT product_code FROM erp_products)),
pv AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_code) AS is_first FROM {scd2_products}),
cv AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM {scd2_customers})
SELECT l.id AS order_item_id, l.order_id, CAST(o.created_at AS DATE) AS order_date_key,
       CASE WHEN ids.id IS NOT NULL THEN md5(CAST(o.customer_id AS VARCHAR)) END AS customer_key, o.customer_id, cv.scd_id AS customer_scd_id,
       md5(s.handle) AS product_key, l.product_id, pv.scd_id AS product_scd_id, o.status AS order_status, l.quantity,
       CAST(CAST(l.price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS unit_price,
       CAST(CAST(l.total_discount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS item_discount,
       CAST(CAST(l.quantity * l.price - l.total_discount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_amount,
       pv.unit_cost, o.created_at, TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
FROM (SELECT DISTINCT * FROM shop_order_lines) l
JOIN cur o ON o.id = l.order_id
LEFT JOIN ids ON ids.id = o.customer_id
LEFT JOIN listed s ON s.id = l.product_id
LEFT JOIN pv ON pv.product_code = s.handle AND (pv.is_first OR pv.valid_from <= o.created_at) AND (pv.valid_to IS NULL OR o.created_at < pv.valid_to)
LEFT JOIN cv ON cv.customer_id = o.customer_id AND (cv.is_first OR cv.valid_from <= o.created_at) AND (cv.valid_to IS NULL OR o.created_at < cv.valid_to)
