WITH uniq AS (
    SELECT 'shop_customers' AS t, 'id' AS c, count(*) AS n FROM (SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'shop_orders', 'id', count(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'shop_order_lines', 'id', count(*) FROM (SELECT id FROM shop_order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'shop_products', 'id', count(*) FROM (SELECT id FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'pay_customers', 'id', count(*) FROM (SELECT id FROM pay_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'payments', 'id', count(*) FROM (SELECT id FROM payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'invoices', 'id', count(*) FROM (SELECT id FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'erp_products', 'product_code', count(*) FROM (SELECT product_code FROM erp_products WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1)
    UNION ALL SELECT 'erp_products', 'product_id', count(*) FROM (SELECT product_id FROM erp_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'erp_suppliers', 'supplier_id', count(*) FROM (SELECT supplier_id FROM erp_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)
), nn AS (
    SELECT 'pay_customers' AS t, 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM pay_customers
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
), acc AS (
    SELECT 'shop_orders' AS t, 'status' AS c, count(DISTINCT status) FILTER (WHERE status NOT IN ('open', 'closed', 'cancelled', 'archived')) AS n FROM shop_orders
    UNION ALL SELECT 'shop_products', 'status', count(DISTINCT status) FILTER (WHERE status NOT IN ('active', 'archived', 'draft')) FROM shop_products
    UNION ALL SELECT 'payments', 'status', count(DISTINCT status) FILTER (WHERE status NOT IN ('succeeded', 'pending', 'failed', 'canceled', 'refunded')) FROM payments
    UNION ALL SELECT 'invoices', 'status', count(DISTINCT status) FILTER (WHERE status NOT IN ('draft', 'open', 'paid', 'uncollectible', 'void')) FROM invoices
), rel AS (
    SELECT 'payments' AS t, 'customer_id -> pay_customers.id' AS c,
           count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT id FROM pay_customers WHERE id IS NOT NULL)) AS n FROM payments
    UNION ALL SELECT 'invoices', 'customer_id -> pay_customers.id',
           count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT id FROM pay_customers WHERE id IS NOT NULL)) FROM invoices
    UNION ALL SELECT 'shop_order_lines', 'order_id -> shop_orders.id',
           count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) FROM shop_order_lines
), expr AS (
    SELECT 'shop_orders' AS t, 'total_price >= 0' AS c, count(*) FILTER (WHERE NOT (total_price >= 0)) AS n FROM shop_orders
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
), rec AS (
    SELECT 'shop_orders' AS t, 'created_at' AS c,
           CASE WHEN coalesce(max(created_at) >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 DAY, false) THEN 0 ELSE 1 END AS n
    FROM shop_orders
    UNION ALL SELECT 'payments', 'created',
           CASE WHEN coalesce(max(created) >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 DAY, false) THEN 0 ELSE 1 END
    FROM payments
), all_tests AS (
    SELECT 'unique' AS test_type, t, c, n FROM uniq
    UNION ALL SELECT 'not_null', t, c, n FROM nn
    UNION ALL SELECT 'accepted_values', t, c, n FROM acc
    UNION ALL SELECT 'relationships', t, c, n FROM rel
    UNION ALL SELECT 'expression', t, c, n FROM expr
    UNION ALL SELECT 'recency', t, c, n FROM rec
)
SELECT test_type, t AS table_name, c AS target, CAST(n AS BIGINT) AS failures,
       CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status
FROM all_tests
