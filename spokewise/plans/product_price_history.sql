SELECT product_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       min(price) AS min_price, max(price) AS max_price,
       CAST(CAST(CASE WHEN count(price) <> 0 THEN sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) * 10000 + count(price)) // (2 * count(price))) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_price,
       count(CASE WHEN sales_amount < price * quantity THEN 1 END) AS discounted_lines
FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL
GROUP BY 1, 2
