WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (
    SELECT l.*, o.created_at, s.handle AS product_code
    FROM (SELECT DISTINCT * FROM shop_order_lines) l
    JOIN cur o ON o.id = l.order_id AND o.status <> 'cancelled'
    JOIN (SELECT DISTINCT id, handle FROM shop_products) s ON s.id = l.product_id
), versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_code) AS is_first FROM {scd2_products}
), sold AS (
    SELECT date_trunc('month', l.created_at) AS month, coalesce(v.category_code, 'unknown') AS category_code, l.quantity,
           l.quantity * l.price - l.total_discount AS net, v.unit_cost, l.total_discount IS NOT NULL AND v.unit_cost IS NOT NULL AS costed
    FROM lines l JOIN versions v ON v.product_code = l.product_code
     AND (v.is_first OR v.valid_from <= l.created_at) AND (v.valid_to IS NULL OR l.created_at < v.valid_to)
)
SELECT CAST(month AS DATE) AS month, category_code, CAST(coalesce(sum(quantity) FILTER (costed), 0) AS BIGINT) AS units,
       CAST(CAST(coalesce(sum(net) FILTER (costed), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_sales,
       CAST(coalesce(sum(quantity * unit_cost) FILTER (costed), 0) AS DECIMAL(18,2)) AS cost_of_goods,
       CAST(CAST(coalesce(sum(net) FILTER (costed), 0) AS DECIMAL(38,0)) * 0.01 - coalesce(sum(quantity * unit_cost) FILTER (costed), 0) AS DECIMAL(18,2)) AS gross_margin,
       count(*) FILTER (NOT costed) AS uncosted_lines
FROM sold GROUP BY ALL
