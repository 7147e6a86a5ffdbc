WITH k AS (
  SELECT customer_key, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT customer_key, total_sales, first_order_date, last_order_date,
       CAST(date_diff('month', first_order_date, last_order_date) AS INTEGER) AS lifespan_months,
       CAST(date_diff('month', last_order_date, current_date) AS INTEGER) AS recency_months,
       CASE WHEN date_diff('month', first_order_date, last_order_date) >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN date_diff('month', first_order_date, last_order_date) >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment
FROM k
