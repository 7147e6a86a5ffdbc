WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
     n AS (SELECT count(DISTINCT order_number) AS orders FROM b),
     per_product AS (SELECT product_key, count(*) AS orders FROM b GROUP BY 1),
     pairs AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders
               FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
               GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT pairs.product_a, pairs.product_b, pairs.orders,
       pairs.orders / n.orders AS support,
       pairs.orders / pa.orders AS confidence_a_to_b,
       pairs.orders / pb.orders AS confidence_b_to_a,
       pairs.orders * n.orders / (pa.orders * pb.orders) AS lift
FROM pairs CROSS JOIN n
JOIN per_product pa ON pa.product_key = pairs.product_a
JOIN per_product pb ON pb.product_key = pairs.product_b
