WITH g AS (
  SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
  GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_key ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS INTEGER) AS ranking,
       customer_key, first_name, last_name, total_sales
FROM g
QUALIFY ranking <= 10
