SELECT 'shop_orders' AS table_name, 'created_at' AS column_name, max(created_at) AS newest,
       coalesce(max(created_at) >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 DAY, false) AS passed
FROM shop_orders
UNION ALL
SELECT 'payments', 'created', max(created),
       coalesce(max(created) >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 1 DAY, false)
FROM payments
