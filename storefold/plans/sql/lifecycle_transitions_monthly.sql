WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), ids AS (SELECT id FROM shop_customers UNION SELECT id FROM pay_customers),
instants AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
states AS (
    SELECT t, ids.id, max(o.created_at) AS last_order,
           CASE WHEN max(o.created_at) IS NULL THEN 'no_orders'
                WHEN max(o.created_at) >= t - INTERVAL 90 DAY THEN 'active'
                WHEN max(o.created_at) >= t - INTERVAL 365 DAY THEN 'at_risk' ELSE 'churned' END AS state
    FROM instants CROSS JOIN ids LEFT JOIN cur o ON o.customer_id = ids.id AND o.created_at < t
    GROUP BY t, ids.id
)
SELECT CAST(n.t AS DATE) AS month_start, p.state AS previous_state, n.state, count(*) AS customers
FROM states n JOIN states p ON p.id = n.id AND p.t = n.t - INTERVAL 1 MONTH
WHERE n.last_order IS NOT NULL
GROUP BY ALL
