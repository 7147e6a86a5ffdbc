WITH d AS (SELECT max(order_date) AS as_of_date FROM fact_sales),
k AS (
  SELECT customer_key, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
         count(DISTINCT order_number) AS orders,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales
  WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
  GROUP BY 1)
SELECT k.customer_key, c.customer_number, c.first_name, c.last_name, c.country,
       k.first_order_date, k.last_order_date,
       CAST(date_diff('day', k.last_order_date, d.as_of_date) AS INTEGER) AS days_since_last_order,
       k.orders, k.total_sales, d.as_of_date
FROM k CROSS JOIN d
LEFT JOIN dim_customer_info c ON c.customer_key = k.customer_key
WHERE k.last_order_date < d.as_of_date - INTERVAL 12 MONTH
