WITH link AS (
    SELECT * FROM erp_product_suppliers
    QUALIFY row_number() OVER (PARTITION BY product_code, supplier_id ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), product AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), supplier AS (
    SELECT * FROM erp_suppliers QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY _batch_loaded_at DESC) = 1
)
SELECT l.product_code, p.product_name, l.supplier_id, s.supplier_name, s.is_active AS supplier_is_active, s.lead_time_days,
       s.payment_terms_days, l.priority, l.purchase_price, l.min_order_quantity
FROM link l LEFT JOIN product p USING (product_code) LEFT JOIN supplier s USING (supplier_id)
WHERE l.is_active
