WITH settled AS (
    SELECT * FROM stock_snapshots
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1
), latest AS (
    SELECT * FROM settled
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code ORDER BY snapshot_date DESC) = 1
), products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), levels AS (
    SELECT s.warehouse_id, s.product_code, p.product_name, s.snapshot_date,
           s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.reorder_point, s.reorder_quantity,
           CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
                WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock'
                ELSE 'in_stock' END AS stock_status
    FROM latest s LEFT JOIN products p ON p.product_code = s.product_code
)
SELECT * FROM levels WHERE stock_status IN ('out_of_stock', 'low_stock')
