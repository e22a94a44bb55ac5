WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), b AS (
    SELECT DISTINCT l.order_id, l.product_id
    FROM shop_order_lines l JOIN cur o ON o.id = l.order_id AND o.status <> 'cancelled'
    WHERE l.product_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY ALL),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.orders AS DOUBLE) * c.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
