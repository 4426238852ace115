WITH d AS (
    SELECT DISTINCT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS date
    FROM mkt_orders
    WHERE regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       rpad(monthname(date), 9, ' ') AS month_name, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       rpad(dayname(date), 9, ' ') AS day_name, dayofweek(date) IN (0, 6) AS is_weekend,
       false AS is_holiday
FROM d WHERE date IS NOT NULL
