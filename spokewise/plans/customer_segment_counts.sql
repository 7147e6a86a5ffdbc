WITH j AS (
  SELECT c.customer_key, sum(s.sales_amount) AS spend,
         date_diff('month', min(s.order_date), max(s.order_date)) AS lifespan
  FROM dim_customer_info c LEFT JOIN fact_sales s ON c.customer_id = s.customer_key
  GROUP BY c.customer_key)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM j GROUP BY 1 ORDER BY 2 DESC
