WITH products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), listings AS (SELECT DISTINCT * FROM shop_products),
products1 AS (
    SELECT * FROM erp_products WHERE _batch_loaded_at < TIMESTAMP '2025-06-27 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), listings1 AS (SELECT DISTINCT * FROM shop_products WHERE _fivetran_synced < TIMESTAMP '2025-06-27 00:00:00'),
dim1 AS (SELECT p.product_code, p.unit_cost FROM products1 p LEFT JOIN listings1 l ON l.handle = p.product_code),
dim2 AS (SELECT p.product_code, p.unit_cost FROM products p LEFT JOIN listings l ON l.handle = p.product_code),
latest1 AS (
    SELECT * FROM (
        SELECT * FROM stock_snapshots WHERE _batch_loaded_at < TIMESTAMP '2025-06-27 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code ORDER BY snapshot_date DESC) = 1
), latest2 AS (
    SELECT * FROM (
        SELECT * FROM stock_snapshots
        QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code ORDER BY snapshot_date DESC) = 1
), run1 AS (
    SELECT CASE WHEN d.product_code IS NOT NULL THEN md5(s.product_code) END AS product_key,
           s.product_code, s.warehouse_id, s.snapshot_date, s.quantity_on_hand,
           s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.quantity_reserved,
           d.unit_cost, CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value,
           s.reorder_point, s.reorder_quantity,
           CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
                WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock'
                ELSE 'in_stock' END AS stock_status,
           TIMESTAMP '2025-06-27 00:00:00' AS _loaded_at
    FROM latest1 s LEFT JOIN dim1 d ON d.product_code = s.product_code
), run2 AS (
    SELECT CASE WHEN d.product_code IS NOT NULL THEN md5(s.product_code) END AS product_key,
           s.product_code, s.warehouse_id, s.snapshot_date, s.quantity_on_hand,
           s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.quantity_reserved,
           d.unit_cost, CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value,
           s.reorder_point, s.reorder_quantity,
           CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
                WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock'
                ELSE 'in_stock' END AS stock_status,
           TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
    FROM latest2 s LEFT JOIN dim2 d ON d.product_code = s.product_code
    WHERE s.snapshot_date >= DATE '2025-06-28'
)
SELECT * FROM run1 WHERE snapshot_date NOT IN (SELECT DISTINCT snapshot_date FROM run2)
UNION ALL
SELECT * FROM run2
