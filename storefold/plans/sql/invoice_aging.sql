WITH inv AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), open_items AS (
    SELECT *, date_diff('day', CAST(due_date AS DATE), DATE '2025-07-01') AS days
    FROM inv WHERE status IN ('open', 'uncollectible') AND amount_remaining > 0
)
SELECT upper(currency) AS currency, CASE WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket,
       count(*) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(CAST(sum(amount_remaining) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS amount_remaining
FROM open_items GROUP BY 1, 2
