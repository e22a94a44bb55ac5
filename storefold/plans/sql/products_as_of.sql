WITH loads AS (
    SELECT DISTINCT product_code, product_name, category_code, unit_cost, unit_price AS list_price, is_active,
           updated_date, _batch_loaded_at
    FROM erp_products
), marked AS (
    SELECT *, max(updated_date) OVER (PARTITION BY product_code ORDER BY _batch_loaded_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM loads
), versions AS (
    SELECT *, updated_date AS valid_from,
           lead(updated_date) OVER (PARTITION BY product_code ORDER BY _batch_loaded_at) AS valid_to
    FROM marked WHERE newest_before IS NULL OR updated_date > newest_before
)
SELECT product_code, product_name, category_code, unit_cost, list_price, is_active, valid_from, valid_to
FROM versions
WHERE valid_from <= TIMESTAMP '2025-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < valid_to)
