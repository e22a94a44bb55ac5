SELECT product_code, product_id, product_name, category_code, subcategory_code, brand, unit_cost,
       unit_price AS list_price, weight_kg, is_active, created_date AS created_at, updated_date AS updated_at,
       _batch_loaded_at AS _loaded_at
FROM erp_products
