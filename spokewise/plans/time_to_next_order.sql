WITH purchases AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
followed AS (
  SELECT order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next_date FROM purchases),
waits AS (
  SELECT coalesce(next_date, (SELECT max(order_date) FROM fact_sales)) - order_date AS days,
         next_date IS NOT NULL AS ended
  FROM followed),
per_day AS (SELECT days, count(*) AS returned FROM waits WHERE ended GROUP BY days),
risks AS (SELECT d.days, d.returned, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk FROM per_day d)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS share_waiting
FROM risks
