SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_sales DESC
