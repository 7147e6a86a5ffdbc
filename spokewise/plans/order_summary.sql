SELECT order_number, count(*) AS lines, count(DISTINCT product_key) AS distinct_products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       min(order_date) AS order_date, min(customer_key) AS customer_key, count(DISTINCT customer_key) AS customer_count
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number
