WITH settled AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1
), products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
)
SELECT s.warehouse_id, s.product_code, s.snapshot_date, s.quantity_on_hand, s.quantity_reserved,
       s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.reorder_point,
       CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value,
       CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
            WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock'
            ELSE 'in_stock' END AS stock_status,
       p.product_id
FROM settled s LEFT JOIN products p ON p.product_code = s.product_code
