WITH rows AS (
    SELECT 'shop_customers' AS table_name, _fivetran_synced AS stamp, updated_at AS event_at FROM shop_customers
    UNION ALL SELECT 'shop_orders', _fivetran_synced, updated_at FROM shop_orders
    UNION ALL SELECT 'erp_products', _batch_loaded_at, updated_date FROM erp_products
    UNION ALL SELECT 'stock_snapshots', _batch_loaded_at, CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP) FROM stock_snapshots
)
SELECT table_name, CAST(stamp AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(stamp) - epoch_us(event_at) > 48 * 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(stamp) - epoch_us(event_at)) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM rows WHERE stamp IS NOT NULL
GROUP BY 1, 2
