SELECT 'shop_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('open', 'closed', 'cancelled', 'archived') GROUP BY status
UNION ALL SELECT 'shop_products', 'status', status, count(*) FROM shop_products
WHERE status IS NOT NULL AND status NOT IN ('active', 'archived', 'draft') GROUP BY status
UNION ALL SELECT 'payments', 'status', status, count(*) FROM payments
WHERE status IS NOT NULL AND status NOT IN ('succeeded', 'pending', 'failed', 'canceled', 'refunded') GROUP BY status
UNION ALL SELECT 'invoices', 'status', status, count(*) FROM invoices
WHERE status IS NOT NULL AND status NOT IN ('draft', 'open', 'paid', 'uncollectible', 'void') GROUP BY status
