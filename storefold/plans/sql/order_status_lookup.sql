WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), ref(order_status, is_terminal, is_revenue) AS (
    VALUES ('open', false, false), ('closed', true, true), ('cancelled', true, false), ('archived', true, true)
)
SELECT o.id AS order_id, o.status AS order_status, r.is_terminal, r.is_revenue
FROM cur o LEFT JOIN ref r ON r.order_status = o.status
