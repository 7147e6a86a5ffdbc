SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT order_number) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date
