WITH y AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, c.country,
         CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS current_sales
  FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, CAST(avg(current_sales) OVER (PARTITION BY country) AS DOUBLE) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY country ORDER BY order_year) AS previous_sales
  FROM y)
SELECT order_year, country, current_sales, avg_sales, previous_sales,
       CAST(current_sales - coalesce(previous_sales, 0) AS DECIMAL(38,2)) AS difference,
       CASE WHEN previous_sales IS NULL THEN 'No Prior Year'
            WHEN current_sales > previous_sales THEN 'Higher Than Prev'
            WHEN current_sales < previous_sales THEN 'Lower Than Prev'
            ELSE 'No Change' END AS change_level
FROM w
