WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), ids AS (
    SELECT id AS customer_id FROM shop_customers UNION SELECT id FROM pay_customers
), o AS (
    SELECT customer_id, sum(total_price) - sum(total_discounts) AS net, min(created_at) AS first_at,
           max(created_at) AS last_at
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
    SELECT customer_id, coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS value_cents
    FROM charges WHERE customer_id IS NOT NULL GROUP BY customer_id
), dim AS (
    SELECT ids.customer_id, o.first_at,
           CAST(CAST(coalesce(p.value_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS value,
           coalesce(o.net, 0) AS net,
           CASE WHEN o.last_at IS NULL THEN 'no_orders'
                WHEN o.last_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY THEN 'active'
                WHEN o.last_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 365 DAY THEN 'at_risk'
                ELSE 'churned' END AS lifecycle
    FROM ids LEFT JOIN o ON o.customer_id = ids.customer_id LEFT JOIN p ON p.customer_id = ids.customer_id
)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS cohort_month, count(*) AS customers,
       CAST(sum(value) AS DECIMAL(18,2)) AS payments_lifetime_value,
       CAST(sum(net) AS DECIMAL(18,2)) AS orders_net_revenue,
       count(*) FILTER (WHERE lifecycle = 'active') AS active_customers,
       count(*) FILTER (WHERE lifecycle = 'churned') AS churned_customers,
       CAST(count(*) FILTER (WHERE lifecycle = 'churned') AS DOUBLE) / count(*) AS churned_share
FROM dim WHERE first_at IS NOT NULL
GROUP BY 1
