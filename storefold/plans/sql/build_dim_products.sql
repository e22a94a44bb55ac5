WITH products AS (
    SELECT * FROM erp_products
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY updated_date DESC, _batch_loaded_at DESC) = 1
), listings AS (SELECT DISTINCT * FROM shop_products)
SELECT md5(p.product_code) AS product_key, p.product_code, p.product_id AS erp_product_id,
       l.id AS shopify_product_id, p.product_name, p.category_code, p.subcategory_code, p.brand,
       l.product_type, l.status AS product_status, p.unit_cost, p.unit_price AS list_price,
       CAST(p.unit_price - p.unit_cost AS DECIMAL(18,2)) AS gross_margin,
       CASE WHEN p.unit_price = 0 THEN NULL
            ELSE CAST(CAST(sign(m.cents) * sign(m.price_cents)
                           * ((2 * abs(m.cents) * 10000 + abs(m.price_cents)) // (2 * abs(m.price_cents)))
                      AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
       END AS margin_pct,
       p.weight_kg, p.is_active, p.created_date AS created_at, TIMESTAMP '2025-07-01 00:00:00' AS _loaded_at
FROM products p
CROSS JOIN LATERAL (SELECT CAST((p.unit_price - p.unit_cost) * 100 AS HUGEINT) AS cents,
                           CAST(p.unit_price * 100 AS HUGEINT) AS price_cents) m
LEFT JOIN listings l ON l.handle = p.product_code
