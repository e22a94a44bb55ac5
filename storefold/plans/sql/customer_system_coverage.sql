WITH shop AS (SELECT DISTINCT id FROM shop_customers),
pay AS (SELECT DISTINCT id FROM pay_customers),
known AS (SELECT id FROM shop UNION SELECT id FROM pay),
cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
)
SELECT 'shop_only' AS category, (SELECT count(*) FROM shop WHERE id NOT IN (SELECT id FROM pay)) AS n
UNION ALL SELECT 'payments_only', (SELECT count(*) FROM pay WHERE id NOT IN (SELECT id FROM shop))
UNION ALL SELECT 'both', (SELECT count(*) FROM shop WHERE id IN (SELECT id FROM pay))
UNION ALL SELECT 'guest_orders', (SELECT count(*) FROM cur WHERE customer_id IS NULL)
UNION ALL SELECT 'orphan_orders',
    (SELECT count(*) FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM known))
UNION ALL SELECT 'orphan_charges',
    (SELECT count(*) FROM charges WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM known))
