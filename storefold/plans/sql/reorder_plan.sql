WITH links AS (
    SELECT * FROM erp_product_suppliers
    QUALIFY row_number() OVER (PARTITION BY product_code, supplier_id ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), offers AS (
    SELECT l.*, s.supplier_name, s.lead_time_days
    FROM links l JOIN (SELECT DISTINCT * FROM erp_suppliers) s ON s.supplier_id = l.supplier_id AND s.is_active
    WHERE l.is_active
    QUALIFY row_number() OVER (PARTITION BY l.product_code ORDER BY l.priority NULLS LAST, l.supplier_id) = 1
)
SELECT a.warehouse_id, a.product_code, a.stock_status, o.supplier_id, o.supplier_name,
       greatest(a.reorder_quantity, coalesce(o.min_order_quantity, a.reorder_quantity)) AS order_quantity,
       CAST(greatest(a.reorder_quantity, coalesce(o.min_order_quantity, a.reorder_quantity)) * o.purchase_price AS DECIMAL(18,2)) AS order_value,
       CAST(DATE '2025-07-01' + to_days(CAST(o.lead_time_days AS INTEGER)) AS DATE) AS expected_arrival
FROM {stock_alerts} a LEFT JOIN offers o ON o.product_code = a.product_code
