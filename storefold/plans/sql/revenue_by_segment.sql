WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), value AS (
    SELECT customer_id, coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS v
    FROM charges WHERE customer_id IS NOT NULL GROUP BY customer_id
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
units AS (SELECT order_id, sum(quantity) AS units FROM lines GROUP BY order_id)
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       CASE WHEN o.customer_id IS NULL THEN 'unknown'
            WHEN coalesce(v.v, 0) >= 100000 THEN 'high' WHEN coalesce(v.v, 0) >= 10000 THEN 'medium'
            ELSE 'low' END AS customer_tier,
       count(*) AS orders_count, count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.total_price) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(o.total_discounts) AS DECIMAL(18,2)) AS total_discounts,
       CAST(sum(o.total_price) - sum(o.total_discounts) AS DECIMAL(18,2)) AS net_revenue,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units_sold
FROM cur o LEFT JOIN value v ON v.customer_id = o.customer_id LEFT JOIN units u ON u.order_id = o.id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
GROUP BY 1, 2
