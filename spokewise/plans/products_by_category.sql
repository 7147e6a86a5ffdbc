SELECT category, count(DISTINCT product_key) AS total_products, CAST(avg(cost) AS DOUBLE) AS avg_cost
FROM dim_product_info GROUP BY category
