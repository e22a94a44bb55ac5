SELECT * FROM (
    SELECT 'shop_customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM shop_customers WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'shop_orders', 'id', CAST(id AS VARCHAR), count(*) FROM shop_orders WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'shop_order_lines', 'id', CAST(id AS VARCHAR), count(*) FROM shop_order_lines WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'shop_products', 'id', CAST(id AS VARCHAR), count(*) FROM shop_products WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'pay_customers', 'id', CAST(id AS VARCHAR), count(*) FROM pay_customers WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'payments', 'id', CAST(id AS VARCHAR), count(*) FROM payments WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'invoices', 'id', CAST(id AS VARCHAR), count(*) FROM invoices WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 'erp_products', 'product_code', product_code, count(*) FROM erp_products WHERE product_code IS NOT NULL GROUP BY product_code
    UNION ALL SELECT 'erp_products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM erp_products WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL SELECT 'erp_suppliers', 'supplier_id', CAST(supplier_id AS VARCHAR), count(*) FROM erp_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id
) WHERE occurrences > 1
