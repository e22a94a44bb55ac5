SELECT id AS order_id, customer_id, status AS order_status, financial_status AS payment_status,
       fulfillment_status, cancel_reason, subtotal_price AS subtotal, total_tax AS tax,
       total_shipping_price_set AS shipping, total_price, total_discounts AS total_discount,
       total_line_items_price AS item_count, created_at, updated_at, cancelled_at, closed_at,
       _fivetran_synced AS _loaded_at
FROM shop_orders
