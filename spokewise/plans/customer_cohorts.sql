WITH d AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sales_amount
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(order_month) AS cohort_month FROM d GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, d.order_month) AS INTEGER) AS months_since_first,
       sizes.cohort_size, count(DISTINCT d.customer_key) AS active_customers,
       CAST(sum(d.sales_amount) AS DECIMAL(38,2)) AS total_sales
FROM d JOIN f USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
