WITH charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
)
SELECT CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS charges,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE amount_refunded > 0) AS refunded_charges,
       CAST(CAST(sum(amount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount,
       CAST(CAST(sum(amount_refunded) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_refunded,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE CAST(sum(amount_refunded) AS DOUBLE) / sum(amount) END AS refund_rate
FROM charges GROUP BY 1
