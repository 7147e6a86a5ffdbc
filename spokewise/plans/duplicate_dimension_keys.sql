SELECT 'customer' AS dimension, customer_key AS key, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer_info d WHERE d.customer_key = c.customer_key)) AS distinct_rows
FROM dim_customer_info c WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'product', product_key, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_product_info d WHERE d.product_key = p.product_key))
FROM dim_product_info p WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
