SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, p.category,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales, CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT s.customer_key) AS customers
FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
