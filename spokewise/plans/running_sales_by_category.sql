WITH m AS (
  SELECT p.category, CAST(date_trunc('month', s.order_date) AS DATE) AS order_month,
         CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY category ORDER BY order_month) AS DECIMAL(38,2)) AS running_total_sales
FROM m
