WITH charges AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1
), payers AS (SELECT DISTINCT * FROM pay_customers),
per_customer AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status = 'succeeded') AS ok,
           sum(amount) FILTER (WHERE status = 'succeeded') AS value_cents,
           min(created) AS first_at, max(created) AS last_at
    FROM charges WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.id AS customer_id, lower(p.email) AS email, p.created AS customer_created_at,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_payments,
       CAST(coalesce(c.ok, 0) AS BIGINT) AS successful_payments,
       CAST(CAST(coalesce(c.value_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS lifetime_value,
       c.first_at AS first_payment_at, c.last_at AS last_payment_at
FROM payers p LEFT JOIN per_customer c ON c.customer_id = p.id
