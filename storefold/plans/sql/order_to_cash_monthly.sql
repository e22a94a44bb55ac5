WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders_count, CAST(sum(total_price) AS DECIMAL(18,2)) AS order_value,
       CAST(coalesce(sum(total_price) FILTER (status = 'open'), 0) AS DECIMAL(18,2)) AS open_value,
       CAST(coalesce(sum(total_price) FILTER (status IN ('closed', 'archived')), 0) AS DECIMAL(18,2)) AS recognised_revenue,
       CAST(coalesce(sum(total_price) FILTER (status IN ('closed', 'archived') AND financial_status IN ('paid', 'partially_refunded')), 0) AS DECIMAL(18,2)) AS collected_revenue,
       count(*) FILTER (status IS NULL OR status NOT IN ('open', 'closed', 'cancelled', 'archived')) AS unlabelled_orders
FROM cur GROUP BY 1
