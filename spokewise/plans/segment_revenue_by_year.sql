WITH k AS (
  SELECT customer_key,
         CASE WHEN date_diff('month', min(order_date), max(order_date)) >= 12 AND sum(sales_amount) > 5000 THEN 'VIP'
              WHEN date_diff('month', min(order_date), max(order_date)) >= 12 AND sum(sales_amount) <= 5000 THEN 'Regular'
              ELSE 'New' END AS customer_segment
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, k.customer_segment,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales, count(DISTINCT s.customer_key) AS customers
FROM fact_sales s JOIN k ON s.customer_key IS NOT DISTINCT FROM k.customer_key
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
