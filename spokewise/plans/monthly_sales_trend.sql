SELECT strftime(m, '%b-%Y') AS order_date, total_sales, total_customers, total_quantity
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m,
             CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
             count(DISTINCT customer_key) AS total_customers,
             CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY m
