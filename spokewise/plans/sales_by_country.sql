SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, c.country,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT s.order_number) AS orders, CAST(sum(s.quantity) AS BIGINT) AS total_quantity
FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
