SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS DECIMAL(38,2)) AS running_total_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date
