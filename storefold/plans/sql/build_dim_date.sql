WITH bounds AS (
    SELECT make_date(CAST(year(min(created_at)) AS INTEGER), 1, 1) AS first_day FROM shop_orders
), days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM bounds, generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2027-07-01 00:00:00', INTERVAL 1 DAY) t(d)
    WHERE d < TIMESTAMP '2027-07-01 00:00:00'
)
SELECT date_day, year(date_day) AS year, quarter(date_day) AS quarter, month(date_day) AS month,
       weekofyear(date_day) AS week_of_year, dayofweek(date_day) AS day_of_week,
       dayofmonth(date_day) AS day_of_month, dayofyear(date_day) AS day_of_year,
       strftime(date_day, '%B') AS month_name, strftime(date_day, '%A') AS day_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       CAST(date_trunc('month', date_day) AS DATE) AS first_day_of_month,
       last_day(date_day) AS last_day_of_month,
       CAST(date_trunc('quarter', date_day) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('year', date_day) AS DATE) AS first_day_of_year,
       year(date_day) * 100 + quarter(date_day) AS year_quarter,
       year(date_day) * 100 + month(date_day) AS year_month
FROM days
