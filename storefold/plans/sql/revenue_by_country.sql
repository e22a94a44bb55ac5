WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), cust AS (
    SELECT * FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
)
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       coalesce(upper(trim(c.country_code)), 'unknown') AS country_code,
       count(*) AS orders_count,
       CAST(sum(o.total_price) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(o.total_price) - sum(o.total_discounts) AS DECIMAL(18,2)) AS net_revenue
FROM cur o LEFT JOIN cust c ON c.id = o.customer_id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
GROUP BY 1, 2
