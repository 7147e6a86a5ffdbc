SELECT p.category, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key
GROUP BY p.category
ORDER BY total_sales DESC
