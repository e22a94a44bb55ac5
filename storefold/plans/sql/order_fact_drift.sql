WITH compared AS (
    SELECT n.order_id, o.order_id IS NULL AS missing, n.total_price - CASE WHEN o.order_id IS NULL THEN 0 ELSE o.total_price END AS price_difference,
           concat_ws(',',
           CASE WHEN n.customer_key IS DISTINCT FROM o.customer_key THEN 'customer_key' END,
           CASE WHEN n.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
           CASE WHEN n.order_date_key IS DISTINCT FROM o.order_date_key THEN 'order_date_key' END,
           CASE WHEN n.order_status IS DISTINCT FROM o.order_status THEN 'order_status' END,
           CASE WHEN n.payment_status IS DISTINCT FROM o.payment_status THEN 'payment_status' END,
           CASE WHEN n.fulfillment_status IS DISTINCT FROM o.fulfillment_status THEN 'fulfillment_status' END,
           CASE WHEN n.cancel_reason IS DISTINCT FROM o.cancel_reason THEN 'cancel_reason' END,
           CASE WHEN n.subtotal IS DISTINCT FROM o.subtotal THEN 'subtotal' END,
           CASE WHEN n.tax IS DISTINCT FROM o.tax THEN 'tax' END,
           CASE WHEN n.shipping IS DISTINCT FROM o.shipping THEN 'shipping' END,
           CASE WHEN n.total_price IS DISTINCT FROM o.total_price THEN 'total_price' END,
           CASE WHEN n.total_discount IS DISTINCT FROM o.total_discount THEN 'total_discount' END,
           CASE WHEN n.line_items_count IS DISTINCT FROM o.line_items_count THEN 'line_items_count' END,
           CASE WHEN n.total_units IS DISTINCT FROM o.total_units THEN 'total_units' END,
           CASE WHEN n.items_net_amount IS DISTINCT FROM o.items_net_amount THEN 'items_net_amount' END,
           CASE WHEN n.distinct_products IS DISTINCT FROM o.distinct_products THEN 'distinct_products' END,
           CASE WHEN n.created_at IS DISTINCT FROM o.created_at THEN 'created_at' END,
           CASE WHEN n.updated_at IS DISTINCT FROM o.updated_at THEN 'updated_at' END,
           CASE WHEN n.cancelled_at IS DISTINCT FROM o.cancelled_at THEN 'cancelled_at' END,
           CASE WHEN n.closed_at IS DISTINCT FROM o.closed_at THEN 'closed_at' END) AS stale_columns
    FROM {build_fct_orders} n LEFT JOIN {load_fct_orders_incremental} o ON o.order_id = n.order_id
)
SELECT order_id, CASE WHEN missing THEN 'missing' ELSE 'stale' END AS state, CASE WHEN NOT missing THEN stale_columns END AS stale_columns,
       CAST(price_difference AS DECIMAL(18,2)) AS price_difference
FROM compared WHERE missing OR stale_columns <> ''
