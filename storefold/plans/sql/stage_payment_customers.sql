SELECT id AS customer_id, lower(email) AS email, name AS customer_name, created AS created_at,
       _fivetran_synced AS _loaded_at
FROM pay_customers
