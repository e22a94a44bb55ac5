WITH stamps AS (
    SELECT 'shop_customers' AS table_name, max(_fivetran_synced) AS max_loaded_at, 12 AS warn_h, 24 AS error_h FROM shop_customers
    UNION ALL SELECT 'shop_orders', max(_fivetran_synced), 12, 24 FROM shop_orders
    UNION ALL SELECT 'shop_order_lines', max(_fivetran_synced), 12, 24 FROM shop_order_lines
    UNION ALL SELECT 'shop_products', max(_fivetran_synced), 12, 24 FROM shop_products
    UNION ALL SELECT 'pay_customers', max(_fivetran_synced), 12, 24 FROM pay_customers
    UNION ALL SELECT 'payments', max(_fivetran_synced), 12, 24 FROM payments
    UNION ALL SELECT 'invoices', max(_fivetran_synced), 12, 24 FROM invoices
    UNION ALL SELECT 'erp_products', max(_batch_loaded_at), 26, 48 FROM erp_products
    UNION ALL SELECT 'stock_snapshots', max(_batch_loaded_at), 26, 48 FROM stock_snapshots
    UNION ALL SELECT 'erp_suppliers', max(_batch_loaded_at), 26, 48 FROM erp_suppliers
)
SELECT table_name, max_loaded_at,
       CAST((epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(max_loaded_at)) // 1000000 AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(max_loaded_at) > error_h * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(max_loaded_at) > warn_h * 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM stamps
