SELECT 'payments' AS child_table, 'customer_id' AS child_column, customer_id AS value, count(*) AS rows FROM payments
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM pay_customers WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'invoices', 'customer_id', customer_id, count(*) FROM invoices
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM pay_customers WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'shop_order_lines', 'order_id', order_id, count(*) FROM shop_order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL) GROUP BY order_id
