WITH counts AS (
    SELECT 'shop_orders' AS table_name, 'total_price >= 0' AS condition, count(*) FILTER (WHERE NOT (total_price >= 0)) AS failing_rows FROM shop_orders
    UNION ALL SELECT 'shop_order_lines', 'quantity > 0', count(*) FILTER (WHERE NOT (quantity > 0)) FROM shop_order_lines
    UNION ALL SELECT 'shop_order_lines', 'price >= 0', count(*) FILTER (WHERE NOT (price >= 0)) FROM shop_order_lines
    UNION ALL SELECT 'payments', 'amount >= 0', count(*) FILTER (WHERE NOT (amount >= 0)) FROM payments
    UNION ALL SELECT 'payments', 'amount_refunded >= 0', count(*) FILTER (WHERE NOT (amount_refunded >= 0)) FROM payments
    UNION ALL SELECT 'invoices', 'amount_due >= 0', count(*) FILTER (WHERE NOT (amount_due >= 0)) FROM invoices
    UNION ALL SELECT 'erp_products', 'unit_cost > 0', count(*) FILTER (WHERE NOT (unit_cost > 0)) FROM erp_products
    UNION ALL SELECT 'erp_products', 'unit_price > 0', count(*) FILTER (WHERE NOT (unit_price > 0)) FROM erp_products
    UNION ALL SELECT 'stock_snapshots', 'quantity_on_hand >= 0', count(*) FILTER (WHERE NOT (quantity_on_hand >= 0)) FROM stock_snapshots
    UNION ALL SELECT 'stock_snapshots', 'quantity_on_hand - quantity_reserved >= 0',
        count(*) FILTER (WHERE NOT (quantity_on_hand - quantity_reserved >= 0)) FROM stock_snapshots
)
SELECT table_name, condition, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM counts
