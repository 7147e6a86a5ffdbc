SELECT product_key, count(*) AS dimension_rows,
       CASE WHEN count(category) = count(*) AND min(category) = max(category) THEN min(category) END AS category
FROM dim_product_info p
WHERE product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.product_key = p.product_key)
GROUP BY product_key
