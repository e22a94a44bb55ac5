SELECT id AS order_item_id, order_id, product_id, variant_id, title AS item_title, vendor, sku, quantity,
       CAST(CAST(price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS unit_price,
       CAST(CAST(total_discount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS item_discount,
       CAST(CAST(quantity * price - total_discount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_amount,
       fulfillment_status, requires_shipping, taxable, _fivetran_synced AS _loaded_at
FROM shop_order_lines
