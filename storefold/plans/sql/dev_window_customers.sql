SELECT id AS customer_id, lower(email) AS email, first_name, last_name,
       trim(first_name || ' ' || last_name) AS full_name,
       phone, city, province, country, country_code, orders_count,
       CAST(CAST(total_spent AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_spent,
       accepts_marketing, verified_email, tax_exempt, tags AS customer_tags, created_at, updated_at,
       _fivetran_synced AS _loaded_at
FROM shop_customers
WHERE created_at >= TIMESTAMP '2025-06-27 00:00:00'
