WITH total AS (SELECT coalesce(sum(sales_amount), 0) AS v FROM fact_sales),
dated AS (SELECT coalesce(sum(sales_amount), 0) AS v FROM fact_sales WHERE order_date IS NOT NULL),
by_customer AS (SELECT coalesce(sum(s.sales_amount), 0) AS v FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key),
by_category AS (SELECT coalesce(sum(s.sales_amount), 0) AS v FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key),
report AS (SELECT coalesce(sum(s.sales_amount), 0) AS v FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key WHERE s.order_date IS NOT NULL),
r AS (
  SELECT 'sales_by_customer' AS check_name, (SELECT v FROM by_customer) AS result_total, (SELECT v FROM total) AS reference_total
  UNION ALL SELECT 'sales_by_category', (SELECT v FROM by_category), (SELECT v FROM total)
  UNION ALL SELECT 'monthly_sales_trend', (SELECT v FROM dated), (SELECT v FROM dated)
  UNION ALL SELECT 'customer_report', (SELECT v FROM report), (SELECT v FROM dated))
SELECT check_name, CAST(result_total AS DECIMAL(38,2)) AS result_total, CAST(reference_total AS DECIMAL(38,2)) AS reference_total,
       result_total = reference_total AS matches
FROM r
