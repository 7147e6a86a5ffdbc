WITH y AS (
  SELECT DISTINCT customer_key, CAST(year(order_date) AS INTEGER) AS order_year
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL)
SELECT a.order_year, count(*) AS customers, count(b.customer_key) AS retained,
       CAST(count(b.customer_key) AS DOUBLE) / count(*) AS retention_rate
FROM y a LEFT JOIN y b ON a.customer_key = b.customer_key AND b.order_year = a.order_year + 1
GROUP BY 1
