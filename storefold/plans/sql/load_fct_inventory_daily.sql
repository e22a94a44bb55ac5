SELECT CASE WHEN p.product_code IS NOT NULL THEN md5(s.product_code) END AS product_key, s.product_code, s.warehouse_id, s.snapshot_date,
       s.quantity_on_hand, s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.quantity_reserved, p.unit_cost,
       CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value, s.reorder_point, s.reorder_quantity,
       CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
            WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock' ELSE 'in_stock' END AS stock_status,
       TIMESTAMP '2025-06-01 00:00:00' AS _loaded_at
FROM (SELECT * FROM stock_snapshots WHERE _batch_loaded_at < TIMESTAMP '2025-06-01 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1) s
LEFT JOIN (SELECT * FROM erp_products WHERE _batch_loaded_at < TIMESTAMP '2025-06-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1) p ON p.product_code = s.product_code
WHERE s.snapshot_date < DATE '2025-05-29'
UNION ALL
SELECT CASE WHEN p.product_code IS NOT NULL THEN md5(s.product_code) END AS product_key, s.product_code, s.warehouse_id, s.snapshot_date,
       s.quantity_on_hand, s.quantity_on_hand - s.quantity_reserved AS quantity_available, s.quantity_reserved, p.unit_cost,
       CAST(s.quantity_on_hand * s.unit_cost AS DECIMAL(18,2)) AS inventory_value, s.reorder_point, s.reorder_quantity,
       CASE WHEN s.quantity_on_hand - s.quantity_reserved <= 0 THEN 'out_of_stock'
            WHEN s.quantity_on_hand - s.quantity_reserved <= s.reorder_point THEN 'low_stock' ELSE 'in_stock' END AS stock_status,
       TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
FROM (SELECT * FROM stock_snapshots WHERE _batch_loaded_at < TIMESTAMP '9999-01-01'
      QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at DESC) = 1) s
LEFT JOIN (SELECT * FROM erp_products WHERE _batch_loaded_at < TIMESTAMP '9999-01-01'
           QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1) p ON p.product_code = s.product_code
WHERE s.snapshot_date >= DATE '2025-05-29'
