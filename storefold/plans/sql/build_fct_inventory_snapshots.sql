WITH settled AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1
), latest AS (
    SELECT * FROM settled
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code ORDER BY snapshot_date DESC) = 1
), products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), listings AS (SELECT DISTINCT * FROM shop_products),
dim AS (SELECT p.product_code, p.unit_cost FROM products p LEFT JOIN listings l ON l.handle = p.product_code)
SELECT CASE WHEN d.product_code IS NOT NULL THEN md5(s.product_code) END AS product_key,
       s.product_code, s.warehouse_id, s.snapshot_date, s.quantity_on_hand,
       s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.quantity_reserved,
       d.unit_cost, CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value,
       s.reorder_point, s.reorder_quantity,
       CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
            WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock'
            ELSE 'in_stock' END AS stock_status,
       TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
FROM latest s LEFT JOIN dim d ON d.product_code = s.product_code
