WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) AS rn
    FROM shop_orders
), cur AS (SELECT * FROM ranked WHERE rn = 1),
lines AS (SELECT DISTINCT id, order_id, quantity FROM shop_order_lines),
units AS (SELECT order_id, sum(quantity) AS units FROM lines GROUP BY order_id)
SELECT CAST(o.created_at AS DATE) AS revenue_date,
       count(*) AS orders_count,
       count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.total_price) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(o.total_discounts) AS DECIMAL(18,2)) AS total_discounts,
       CAST(sum(o.total_price) - sum(o.total_discounts) AS DECIMAL(18,2)) AS net_revenue,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units_sold,
       CAST(sum(o.total_price) AS DOUBLE) / count(o.total_price) AS avg_order_value
FROM cur o LEFT JOIN units u ON u.order_id = o.id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
GROUP BY 1
