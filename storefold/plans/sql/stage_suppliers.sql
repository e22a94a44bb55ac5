SELECT supplier_id, supplier_name, country_code, lead_time_days, payment_terms_days, is_active,
       created_date AS created_at, _batch_loaded_at AS _loaded_at
FROM erp_suppliers
