WITH y AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, p.category,
         CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS current_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, sum(current_sales) OVER (PARTITION BY category) AS tot,
         count(current_sales) OVER (PARTITION BY category) AS n,
         lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS previous_year_sales
  FROM y)
SELECT order_year, category, current_sales, CAST(CAST(CASE WHEN n <> 0 THEN sign(tot) * ((2 * abs(CAST(tot * 100 AS HUGEINT)) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS average_sales, previous_year_sales,
       CAST(current_sales - coalesce(previous_year_sales, 0) AS DECIMAL(38,2)) AS difference_from_previous_year,
       CASE WHEN previous_year_sales IS NULL THEN 'No Prior Year'
            WHEN current_sales > previous_year_sales THEN 'Higher Than Prev'
            WHEN current_sales < previous_year_sales THEN 'Lower Than Prev'
            ELSE 'No Change' END AS level
FROM w
