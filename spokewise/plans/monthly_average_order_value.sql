WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL AND order_number IS NOT NULL GROUP BY 1)
SELECT order_month, orders, total_sales, CAST(CAST(CASE WHEN orders <> 0 THEN sign(total_sales) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + orders) // (2 * orders)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS average_order_value FROM m
