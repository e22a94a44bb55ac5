WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), cust AS (
    SELECT * FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), ids AS (
    SELECT id AS customer_id FROM shop_customers UNION SELECT id FROM pay_customers
), o AS (
    SELECT customer_id, count(*) AS total_orders, count(*) FILTER (WHERE status = 'closed') AS completed_orders,
           sum(total_price) - sum(total_discounts) AS net,
           CAST(sum(total_price) AS DOUBLE) / count(total_price) AS aov,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status = 'succeeded') AS ok,
           CAST(CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS value,
           min(created) AS first_at, max(created) AS last_at
    FROM charges WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT md5(CAST(ids.customer_id AS VARCHAR)) AS customer_key, ids.customer_id,
       lower(cust.email) AS email, trim(cust.first_name || ' ' || cust.last_name) AS full_name,
       cust.country_code, cust.created_at AS customer_created_at,
       CAST(coalesce(p.n, 0) AS BIGINT) AS total_payments,
       CAST(coalesce(p.ok, 0) AS BIGINT) AS successful_payments,
       CAST(coalesce(p.value, 0) AS DECIMAL(18,2)) AS payments_lifetime_value,
       p.first_at AS first_payment_at, p.last_at AS last_payment_at,
       CAST(coalesce(o.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.completed_orders, 0) AS BIGINT) AS completed_orders,
       CAST(coalesce(o.net, 0) AS DECIMAL(18,2)) AS orders_net_revenue,
       o.aov AS avg_order_value, o.first_at AS first_order_at, o.last_at AS last_order_at,
       CAST(date_diff('day', CAST(o.first_at AS DATE), CAST(o.last_at AS DATE)) AS INTEGER) AS customer_lifespan_days,
       CASE WHEN coalesce(p.value, 0) >= 1000 THEN 'high' WHEN coalesce(p.value, 0) >= 100 THEN 'medium'
            ELSE 'low' END AS customer_tier,
       CASE WHEN o.last_at IS NULL THEN 'no_orders'
            WHEN o.last_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY THEN 'active'
            WHEN o.last_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 365 DAY THEN 'at_risk'
            ELSE 'churned' END AS customer_lifecycle,
       TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
FROM ids
LEFT JOIN cust ON cust.id = ids.customer_id
LEFT JOIN o ON o.customer_id = ids.customer_id
LEFT JOIN p ON p.customer_id = ids.customer_id
