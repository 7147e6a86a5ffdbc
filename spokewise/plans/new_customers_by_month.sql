WITH d AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sales_amount
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(order_month) AS first_month FROM d GROUP BY 1)
SELECT f.first_month AS order_month, count(DISTINCT f.customer_key) AS new_customers,
       CAST(sum(d.sales_amount) AS DECIMAL(38,2)) AS first_month_sales
FROM f JOIN d ON d.customer_key = f.customer_key AND d.order_month = f.first_month
GROUP BY 1
