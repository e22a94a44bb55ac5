WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), lines AS (SELECT DISTINCT * FROM shop_order_lines),
units AS (SELECT order_id, sum(quantity) AS units FROM lines GROUP BY order_id),
per_customer AS (
    SELECT c.customer_id, count(*) AS total_orders,
           count(*) FILTER (WHERE c.status = 'closed') AS completed_orders,
           count(*) FILTER (WHERE c.status = 'cancelled') AS cancelled_orders,
           sum(c.total_price) AS gross, sum(c.total_discounts) AS disc,
           CAST(sum(c.total_price) AS DOUBLE) / count(c.total_price) AS aov,
           sum(coalesce(u.units, 0)) AS units, min(c.created_at) AS first_at, max(c.created_at) AS last_at
    FROM cur c LEFT JOIN units u ON u.order_id = c.id
    WHERE c.customer_id IS NOT NULL
    GROUP BY c.customer_id
), cust AS (
    SELECT * FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
)
SELECT cust.id AS customer_id, lower(cust.email) AS email, trim(cust.first_name || ' ' || cust.last_name) AS full_name,
       cust.country_code, cust.created_at AS shopify_created_at,
       CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(p.completed_orders, 0) AS BIGINT) AS completed_orders,
       CAST(coalesce(p.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(p.gross, 0) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(coalesce(p.disc, 0) AS DECIMAL(18,2)) AS total_discounts,
       CAST(coalesce(p.gross - p.disc, 0) AS DECIMAL(18,2)) AS net_revenue,
       p.aov AS avg_order_value,
       CAST(coalesce(p.units, 0) AS BIGINT) AS total_units_purchased,
       p.first_at AS first_order_at, p.last_at AS last_order_at,
       CAST(date_diff('day', CAST(p.first_at AS DATE), CAST(p.last_at AS DATE)) AS INTEGER) AS customer_lifespan_days
FROM cust LEFT JOIN per_customer p ON p.customer_id = cust.id
