SELECT c.gender, c.marital_status, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT s.customer_key) AS total_customers, CAST(sum(s.quantity) AS BIGINT) AS total_quantity
FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
WHERE s.order_date IS NOT NULL
GROUP BY c.gender, c.marital_status
