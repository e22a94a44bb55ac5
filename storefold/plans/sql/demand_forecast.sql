WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), sold AS (
    SELECT s.handle AS product_code, l.quantity, o.created_at
    FROM (SELECT DISTINCT * FROM shop_order_lines) l
    JOIN cur o ON o.id = l.order_id AND o.status <> 'cancelled'
    JOIN (SELECT DISTINCT id, handle FROM shop_products WHERE handle IN (SELECT product_code FROM erp_products)) s ON s.id = l.product_id
), dates AS (SELECT unnest([DATE '2025-06-03', DATE '2025-07-01']) AS forecast_date),
before AS (
    SELECT forecast_date, product_code,
           coalesce(sum(quantity) FILTER (created_at >= forecast_date - INTERVAL 28 DAY), 0) AS units_previous,
           sum(quantity * pow(0.9, (date_diff('day', CAST(created_at AS DATE), forecast_date) - 1) // 28)) AS weight
    FROM sold JOIN dates ON created_at < forecast_date GROUP BY ALL
), after AS (
    SELECT product_code, sum(quantity) AS units FROM sold
    WHERE created_at >= DATE '2025-06-03' AND created_at < DATE '2025-07-01' GROUP BY ALL
)
SELECT forecast_date, product_code, CAST(units_previous AS BIGINT) AS units_previous,
       CAST(sum(units_previous) OVER w AS DOUBLE) * weight / sum(weight) OVER w AS units_forecast,
       CASE WHEN forecast_date = DATE '2025-06-03' THEN CAST(coalesce(units, 0) AS BIGINT) END AS units_actual
FROM before LEFT JOIN after USING (product_code)
WINDOW w AS (PARTITION BY forecast_date)
