WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
monthly AS (
    SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, l.product_id,
           sum(l.quantity * l.price - l.total_discount) AS net_cents, sum(l.quantity) AS units
    FROM lines l JOIN cur o ON o.id = l.order_id
    WHERE o.status IS NOT NULL AND o.status <> 'cancelled' AND l.product_id IS NOT NULL
      AND l.total_discount IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_cents DESC, product_id ASC) AS rank FROM monthly
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(CAST(net_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_sales, CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10
