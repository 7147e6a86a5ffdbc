WITH k AS (SELECT product_key, sum(sales_amount) AS revenue FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CASE WHEN revenue > 50000 THEN 'High-Performers' WHEN revenue BETWEEN 10000 AND 50000 THEN 'Mid-Performers'
            ELSE 'Low-Performers' END AS performance_segment,
       count(product_key) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales
FROM k GROUP BY 1
