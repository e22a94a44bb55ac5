SELECT warehouse_id, product_code, snapshot_date, quantity_on_hand, quantity_reserved,
       quantity_on_hand - quantity_reserved AS quantity_available, reorder_point, reorder_quantity, unit_cost,
       CAST(quantity_on_hand * unit_cost AS DECIMAL(18,2)) AS inventory_value, _batch_loaded_at AS _loaded_at
FROM stock_snapshots
