WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), versions AS (
    SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY id
)
SELECT cur.*, CAST(versions.versions AS BIGINT) AS versions
FROM cur JOIN versions USING (id)
