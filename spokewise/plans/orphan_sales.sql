SELECT 'customer' AS kind, s.customer_key AS key, count(*) AS lines, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
FROM fact_sales s WHERE s.customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer_info c WHERE c.customer_key = s.customer_key) GROUP BY 2
UNION ALL
SELECT 'customer_null', NULL, count(*), CAST(sum(sales_amount) AS DECIMAL(38,2)) FROM fact_sales WHERE customer_key IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product', s.product_key, count(*), CAST(sum(s.sales_amount) AS DECIMAL(38,2))
FROM fact_sales s WHERE s.product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_product_info p WHERE p.product_key = s.product_key) GROUP BY 2
UNION ALL
SELECT 'product_null', NULL, count(*), CAST(sum(sales_amount) AS DECIMAL(38,2)) FROM fact_sales WHERE product_key IS NULL HAVING count(*) > 0
