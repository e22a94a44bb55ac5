SELECT id AS product_id, title AS product_title, vendor, product_type, handle AS product_handle,
       status AS product_status, tags AS product_tags, created_at, updated_at, published_at,
       _fivetran_synced AS _loaded_at
FROM shop_products
