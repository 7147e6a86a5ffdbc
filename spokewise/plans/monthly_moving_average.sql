WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, total_sales,
       CAST(avg(total_sales) OVER (ORDER BY year(order_month) * 12 + month(order_month)
                                   RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg_sales
FROM m
