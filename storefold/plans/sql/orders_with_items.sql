WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
rollup AS (
    SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(quantity * price - total_discount) AS net,
           sum(total_discount) AS disc, count(DISTINCT product_id) AS products
    FROM lines GROUP BY order_id
)
SELECT c.id AS order_id, c.customer_id, c.status AS order_status, c.financial_status AS payment_status,
       c.fulfillment_status, c.cancel_reason, c.subtotal_price AS subtotal, c.total_tax AS tax,
       c.total_shipping_price_set AS shipping, c.total_price, c.total_discounts AS total_discount,
       c.created_at, c.updated_at, c.cancelled_at, c.closed_at,
       CAST(coalesce(r.n, 0) AS BIGINT) AS line_items_count,
       CAST(coalesce(r.units, 0) AS BIGINT) AS total_units,
       CAST(CAST(coalesce(r.net, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS items_net_amount,
       CAST(CAST(coalesce(r.disc, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS items_total_discount,
       CAST(coalesce(r.products, 0) AS BIGINT) AS distinct_products
FROM cur c LEFT JOIN rollup r ON r.order_id = c.id
