WITH cur1 AS (
    SELECT * FROM shop_orders WHERE _fivetran_synced < TIMESTAMP '2025-06-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines1 AS (SELECT DISTINCT * FROM shop_order_lines WHERE _fivetran_synced < TIMESTAMP '2025-06-01 00:00:00'),
rollup1 AS (
    SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(quantity * price - total_discount) AS net,
           count(DISTINCT product_id) AS products
    FROM lines1 GROUP BY order_id
), ids1 AS (
    SELECT id FROM shop_customers WHERE _fivetran_synced < TIMESTAMP '2025-06-01 00:00:00'
    UNION SELECT id FROM pay_customers WHERE _fivetran_synced < TIMESTAMP '2025-06-01 00:00:00'
), run1 AS (
    SELECT c.id AS order_id, CASE WHEN ids1.id IS NOT NULL THEN md5(CAST(c.customer_id AS VARCHAR)) END AS customer_key,
           c.customer_id, CAST(c.created_at AS DATE) AS order_date_key,
           c.status AS order_status, c.financial_status AS payment_status, c.fulfillment_status, c.cancel_reason,
           c.subtotal_price AS subtotal, c.total_tax AS tax, c.total_shipping_price_set AS shipping, c.total_price,
           c.total_discounts AS total_discount,
           CAST(coalesce(r.n, 0) AS BIGINT) AS line_items_count, CAST(coalesce(r.units, 0) AS BIGINT) AS total_units,
           CAST(CAST(coalesce(r.net, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS items_net_amount,
           CAST(coalesce(r.products, 0) AS BIGINT) AS distinct_products,
           c.created_at, c.updated_at, c.cancelled_at, c.closed_at, TIMESTAMP '2025-06-01 00:00:00' AS _loaded_at
    FROM cur1 c LEFT JOIN rollup1 r ON r.order_id = c.id LEFT JOIN ids1 ON ids1.id = c.customer_id
), mark AS (SELECT max(updated_at) AS m FROM run1),
cur2 AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines2 AS (SELECT DISTINCT * FROM shop_order_lines),
rollup2 AS (
    SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(quantity * price - total_discount) AS net,
           count(DISTINCT product_id) AS products
    FROM lines2 GROUP BY order_id
), ids2 AS (SELECT id FROM shop_customers UNION SELECT id FROM pay_customers),
batch AS (
    SELECT c.id AS order_id, CASE WHEN ids2.id IS NOT NULL THEN md5(CAST(c.customer_id AS VARCHAR)) END AS customer_key,
           c.customer_id, CAST(c.created_at AS DATE) AS order_date_key,
           c.status AS order_status, c.financial_status AS payment_status, c.fulfillment_status, c.cancel_reason,
           c.subtotal_price AS subtotal, c.total_tax AS tax, c.total_shipping_price_set AS shipping, c.total_price,
           c.total_discounts AS total_discount,
           CAST(coalesce(r.n, 0) AS BIGINT) AS line_items_count, CAST(coalesce(r.units, 0) AS BIGINT) AS total_units,
           CAST(CAST(coalesce(r.net, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS items_net_amount,
           CAST(coalesce(r.products, 0) AS BIGINT) AS distinct_products,
           c.created_at, c.updated_at, c.cancelled_at, c.closed_at, TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
    FROM cur2 c LEFT JOIN rollup2 r ON r.order_id = c.id LEFT JOIN ids2 ON ids2.id = c.customer_id
    WHERE c.updated_at > coalesce((SELECT m FROM mark), TIMESTAMP '0001-01-01 00:00:00')
)
SELECT t.order_id, t.customer_key, t.customer_id, t.order_date_key,
       CASE WHEN b.order_id IS NOT NULL THEN b.order_status ELSE t.order_status END AS order_status,
       CASE WHEN b.order_id IS NOT NULL THEN b.payment_status ELSE t.payment_status END AS payment_status,
       CASE WHEN b.order_id IS NOT NULL THEN b.fulfillment_status ELSE t.fulfillment_status END AS fulfillment_status,
       t.cancel_reason, t.subtotal, t.tax, t.shipping,
       CASE WHEN b.order_id IS NOT NULL THEN b.total_price ELSE t.total_price END AS total_price,
       CASE WHEN b.order_id IS NOT NULL THEN b.total_discount ELSE t.total_discount END AS total_discount,
       t.line_items_count, t.total_units, t.items_net_amount, t.distinct_products, t.created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.updated_at ELSE t.updated_at END AS updated_at,
       t.cancelled_at, t.closed_at,
       CASE WHEN b.order_id IS NOT NULL THEN b._loaded_at ELSE t._loaded_at END AS _loaded_at
FROM run1 t LEFT JOIN batch b ON b.order_id = t.order_id
UNION ALL
SELECT * FROM batch WHERE order_id NOT IN (SELECT order_id FROM run1)
