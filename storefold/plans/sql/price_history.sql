WITH loads AS (
    SELECT DISTINCT product_code, unit_cost, unit_price AS list_price, updated_date, _batch_loaded_at
    FROM erp_products
), marked AS (
    SELECT *, max(updated_date) OVER (PARTITION BY product_code ORDER BY _batch_loaded_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM loads
), versions AS (
    SELECT product_code, unit_cost, list_price, updated_date AS valid_from,
           lag(list_price) OVER (PARTITION BY product_code ORDER BY updated_date) AS old_list_price,
           lag(unit_cost) OVER (PARTITION BY product_code ORDER BY updated_date) AS old_unit_cost,
           row_number() OVER (PARTITION BY product_code ORDER BY updated_date) AS n
    FROM marked WHERE newest_before IS NULL OR updated_date > newest_before
)
SELECT product_code, valid_from AS changed_at, old_list_price, list_price AS new_list_price,
       old_unit_cost, unit_cost AS new_unit_cost
FROM versions
WHERE n > 1 AND (old_list_price IS DISTINCT FROM list_price OR old_unit_cost IS DISTINCT FROM unit_cost)
