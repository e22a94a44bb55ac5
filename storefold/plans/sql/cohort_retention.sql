WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS order_month
    FROM cur WHERE status IS NOT NULL AND status <> 'cancelled' AND customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM months GROUP BY customer_id),
active AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, m.order_month) AS INTEGER) AS months_since_first,
           count(*) AS customers
    FROM months m JOIN cohorts c USING (customer_id)
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_first, a.customers, s.customers AS cohort_customers,
       CAST(a.customers AS DOUBLE) / s.customers AS retention_rate
FROM active a JOIN active s ON s.cohort_month = a.cohort_month AND s.months_since_first = 0
