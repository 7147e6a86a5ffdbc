WITH d AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, shipping_date, due_date,
         date_diff('day', order_date, shipping_date) AS days
  FROM fact_sales WHERE order_date IS NOT NULL)
SELECT order_month, count(*) AS lines, count(shipping_date) AS shipped_lines,
       CAST(CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((2 * abs(CAST(sum(days) AS HUGEINT)) * 100 + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_days_to_ship,
       CAST(max(days) AS INTEGER) AS max_days_to_ship,
       count(CASE WHEN shipping_date > due_date THEN 1 END) AS late_lines
FROM d GROUP BY 1
