WITH b AS (
  SELECT DISTINCT s.order_number, p.category
  FROM (SELECT DISTINCT order_number, product_key FROM fact_sales
        WHERE order_number IS NOT NULL AND product_key IS NOT NULL) s
  JOIN dim_product_info p ON p.product_key = s.product_key
  WHERE p.category IS NOT NULL),
c AS (SELECT category, count(*) AS category_orders FROM b GROUP BY 1),
pairs AS (
  SELECT x.category AS category_a, y.category AS category_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.category < y.category
  GROUP BY 1, 2)
SELECT pairs.category_a, pairs.category_b, pairs.orders,
       ca.category_orders AS orders_a, cb.category_orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) / ca.category_orders AS share_of_a_with_b,
       CAST(pairs.orders AS DOUBLE) / cb.category_orders AS share_of_b_with_a
FROM pairs
JOIN c ca ON ca.category = pairs.category_a
JOIN c cb ON cb.category = pairs.category_b
WHERE pairs.orders >= 1
