WITH o AS (SELECT order_number, count(*) AS lines, sum(sales_amount) AS revenue
           FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1)
SELECT lines, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM o GROUP BY lines
