SELECT customer_key, count(*) AS dimension_rows, min(create_date) AS create_date
FROM dim_customer_info c
WHERE customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.customer_key = c.customer_key)
GROUP BY customer_key
