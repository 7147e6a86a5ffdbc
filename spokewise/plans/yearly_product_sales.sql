WITH y AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS current_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, product_name, current_sales, CAST(current_sales AS DECIMAL(38,6)) AS average_sales,
       lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
FROM y
