WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), sold AS (
    SELECT s.handle AS product_code, sum(l.quantity) AS units
    FROM (SELECT DISTINCT * FROM shop_order_lines) l
    JOIN cur o ON o.id = l.order_id AND o.status <> 'cancelled' AND o.created_at >= TIMESTAMP '2025-06-03' AND o.created_at < TIMESTAMP '2025-07-01'
    JOIN (SELECT DISTINCT id, handle FROM shop_products) s ON s.id = l.product_id
    WHERE s.handle IN (SELECT product_code FROM erp_products)
    GROUP BY 1
), links AS (
    SELECT * FROM erp_product_suppliers
    QUALIFY row_number() OVER (PARTITION BY product_code, supplier_id ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), offers AS (
    SELECT l.product_code, s.lead_time_days
    FROM links l JOIN (SELECT DISTINCT * FROM erp_suppliers) s ON s.supplier_id = l.supplier_id AND s.is_active
    WHERE l.is_active
    QUALIFY row_number() OVER (PARTITION BY l.product_code ORDER BY l.priority NULLS LAST, l.supplier_id) = 1
), stock AS (
    SELECT product_code, CAST(coalesce(sum(quantity_available), 0) AS BIGINT) AS units_available FROM {stock_levels} GROUP BY 1
), cover AS (
    SELECT stock.*, CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold,
           CASE WHEN sold.units > 0 THEN units_available * 28.0::DOUBLE / sold.units END AS days_of_cover, lead_time_days
    FROM stock LEFT JOIN sold USING (product_code) LEFT JOIN offers USING (product_code)
)
SELECT *, days_of_cover < lead_time_days AS sells_out_first FROM cover
