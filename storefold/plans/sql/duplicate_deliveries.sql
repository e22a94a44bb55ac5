WITH summary AS (
    SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
           (SELECT count(DISTINCT id) FROM shop_customers) AS keys,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shop_customers) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS versioned_keys
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
           (SELECT count(DISTINCT id) FROM shop_orders),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shop_orders) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'shop_order_lines', (SELECT count(*) FROM shop_order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_lines)),
           (SELECT count(DISTINCT id) FROM shop_order_lines),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shop_order_lines) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)),
           (SELECT count(DISTINCT id) FROM shop_products),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shop_products) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'pay_customers', (SELECT count(*) FROM pay_customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM pay_customers)),
           (SELECT count(DISTINCT id) FROM pay_customers),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM pay_customers) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
           (SELECT count(DISTINCT id) FROM payments),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM payments) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)),
           (SELECT count(DISTINCT id) FROM invoices),
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM invoices) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'erp_products', (SELECT count(*) FROM erp_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_products)),
           (SELECT count(DISTINCT product_code) FROM erp_products),
           (SELECT count(*) FROM (SELECT product_code FROM (SELECT DISTINCT * FROM erp_products) WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1))
    UNION ALL SELECT 'stock_snapshots', (SELECT count(*) FROM stock_snapshots), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots)),
           (SELECT count(*) FROM (SELECT DISTINCT warehouse_id, product_code, snapshot_date FROM stock_snapshots
                                  WHERE warehouse_id IS NOT NULL AND product_code IS NOT NULL AND snapshot_date IS NOT NULL)),
           (SELECT count(*) FROM (SELECT warehouse_id, product_code, snapshot_date FROM (SELECT DISTINCT * FROM stock_snapshots)
                                  WHERE warehouse_id IS NOT NULL AND product_code IS NOT NULL AND snapshot_date IS NOT NULL
                                  GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'erp_suppliers', (SELECT count(*) FROM erp_suppliers), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_suppliers)),
           (SELECT count(DISTINCT supplier_id) FROM erp_suppliers),
           (SELECT count(*) FROM (SELECT supplier_id FROM (SELECT DISTINCT * FROM erp_suppliers) WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1))
)
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS copy_rows, CAST(keys AS BIGINT) AS keys,
       CAST(versioned_keys AS BIGINT) AS versioned_keys
FROM summary
