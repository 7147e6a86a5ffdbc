SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_years
FROM fact_sales
