SELECT n.* REPLACE (CASE WHEN d.order_id IS NULL THEN o._loaded_at ELSE TIMESTAMP '2025-07-02 00:00:00' END AS _loaded_at)
FROM {build_fct_orders} n
LEFT JOIN {load_fct_orders_incremental} o ON o.order_id = n.order_id
LEFT JOIN {order_fact_drift} d ON d.order_id = n.order_id
