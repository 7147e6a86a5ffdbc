SELECT country, count(DISTINCT customer_key) AS total_customers
FROM dim_customer_info WHERE customer_key IS NOT NULL GROUP BY country
