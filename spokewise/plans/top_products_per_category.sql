WITH g AS (
  SELECT p.category, p.product_name, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_name ASC NULLS FIRST) AS INTEGER) AS ranking,
       product_name, total_sales
FROM g
QUALIFY ranking <= 3
