WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
per_order AS (
    SELECT order_id, count(*) AS n, sum(coalesce(quantity * price, 0)) AS cents FROM lines GROUP BY order_id
)
SELECT o.id AS order_id, o.total_line_items_price AS stored_items_total, CAST(coalesce(p.n, 0) AS BIGINT) AS lines,
       CAST(CAST(coalesce(p.cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS lines_total,
       CAST(o.total_line_items_price - CAST(coalesce(p.cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS difference,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'no_lines'
            WHEN o.total_line_items_price - CAST(coalesce(p.cents, 0) AS DECIMAL(38,0)) * 0.01 = 0 THEN 'match'
            ELSE 'mismatch' END AS status
FROM cur o LEFT JOIN per_order p ON p.order_id = o.id
