WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
listings AS (SELECT DISTINCT id, handle FROM shop_products),
products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
)
SELECT p.product_code, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(CAST(sum(l.quantity * l.price - l.total_discount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_sales,
       CAST(sum(l.quantity * p.unit_cost) AS DECIMAL(18,2)) AS cost_of_goods,
       CAST(CAST(sum(l.quantity * l.price - l.total_discount) AS DECIMAL(38,0)) * 0.01
            - sum(l.quantity * p.unit_cost) AS DECIMAL(18,2)) AS gross_profit
FROM lines l
JOIN cur o ON o.id = l.order_id AND o.status IS NOT NULL AND o.status <> 'cancelled'
JOIN listings s ON s.id = l.product_id
JOIN products p ON p.product_code = s.handle
GROUP BY p.product_code
