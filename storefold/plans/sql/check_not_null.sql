WITH counts AS (
    SELECT 'pay_customers' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM pay_customers
    UNION ALL SELECT 'payments', 'id', count(*) FILTER (WHERE id IS NULL) FROM payments
    UNION ALL SELECT 'payments', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM payments
    UNION ALL SELECT 'invoices', 'id', count(*) FILTER (WHERE id IS NULL) FROM invoices
    UNION ALL SELECT 'invoices', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM invoices
    UNION ALL SELECT 'shop_orders', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
    UNION ALL SELECT 'shop_products', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_products
    UNION ALL SELECT 'shop_order_lines', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_order_lines
    UNION ALL SELECT 'shop_order_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_order_lines
    UNION ALL SELECT 'erp_products', 'product_code', count(*) FILTER (WHERE product_code IS NULL) FROM erp_products
    UNION ALL SELECT 'erp_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM erp_products
    UNION ALL SELECT 'stock_snapshots', 'warehouse_id', count(*) FILTER (WHERE warehouse_id IS NULL) FROM stock_snapshots
    UNION ALL SELECT 'stock_snapshots', 'product_code', count(*) FILTER (WHERE product_code IS NULL) FROM stock_snapshots
    UNION ALL SELECT 'stock_snapshots', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stock_snapshots
    UNION ALL SELECT 'erp_suppliers', 'supplier_id', count(*) FILTER (WHERE supplier_id IS NULL) FROM erp_suppliers
)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM counts
