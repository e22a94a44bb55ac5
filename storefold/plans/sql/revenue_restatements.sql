WITH reports AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
known AS (
    SELECT t, o.* FROM reports JOIN shop_orders o ON o._fivetran_synced < t
    QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), shown AS (
    SELECT t, date_trunc('month', created_at) AS month, count(*) AS orders_count, sum(total_price) AS gross, sum(total_price) - sum(total_discounts) AS net
    FROM known WHERE status <> 'cancelled' GROUP BY ALL
)
SELECT CAST(s.t AS DATE) AS report_date, CAST(s.month AS DATE) AS month, s.orders_count, CAST(s.gross AS DECIMAL(18,2)) AS gross_revenue,
       CAST(s.net AS DECIMAL(18,2)) AS net_revenue, CAST(s.gross - p.gross AS DECIMAL(18,2)) AS gross_change
FROM shown s LEFT JOIN shown p ON p.month = s.month AND p.t = s.t - INTERVAL 1 MONTH
