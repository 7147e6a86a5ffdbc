SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS row_count,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales, count(*) AS stored_rows, CAST(0 AS BIGINT) AS split_customers
FROM fact_sales GROUP BY 1
