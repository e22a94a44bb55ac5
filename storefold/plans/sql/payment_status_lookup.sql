WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), ref(payment_status, is_successful, is_terminal) AS (
    VALUES ('pending', false, false), ('authorized', false, false), ('partially_paid', false, false),
           ('paid', true, true), ('partially_refunded', true, true), ('refunded', false, true),
           ('voided', false, true)
)
SELECT o.id AS order_id, o.financial_status AS payment_status, r.is_successful, r.is_terminal
FROM cur o LEFT JOIN ref r ON r.payment_status = o.financial_status
