WITH inv AS (
    SELECT lower(currency) AS currency, amount_due AS due, CAST(period_start AS DATE) AS first_day,
           greatest(date_diff('day', CAST(period_start AS DATE), CAST(period_end AS DATE)), 1) AS n
    FROM (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1)
    WHERE status NOT IN ('draft', 'void')
), days AS (
    SELECT *, unnest(generate_series(1, n)) AS k FROM inv
), months AS (
    SELECT CAST(date_trunc('month', first_day + CAST(k - 1 AS INTEGER)) AS DATE) AS month, currency,
           coalesce(sum(CASE WHEN k = 1 THEN due END), 0) AS billed,
           coalesce(sum(round(due * k / n) - round(due * (k - 1) / n)), 0) AS earned
    FROM days GROUP BY 1, 2
)
SELECT month, currency, CAST(billed / 100 AS DECIMAL(18,2)) AS billed, CAST(earned / 100 AS DECIMAL(18,2)) AS earned,
       CAST(sum(billed - earned) OVER (PARTITION BY currency ORDER BY month) / 100 AS DECIMAL(18,2)) AS deferred
FROM months
