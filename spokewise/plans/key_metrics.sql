WITH s AS (
  SELECT sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
         sum(price) AS price_sum, count(price) AS price_n,
         count(DISTINCT order_number) AS total_orders
  FROM fact_sales)
SELECT 'Total Sales' AS measure_name, CAST(total_sales AS DECIMAL(38,2)) AS measure_value FROM s
UNION ALL SELECT 'Total Quantity', CAST(total_quantity AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'Average Price',
  CAST(CAST(CASE WHEN price_n <> 0 THEN sign(price_sum) * ((2 * abs(CAST(price_sum * 100 AS HUGEINT)) + price_n) // (2 * price_n)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'Total Number of Orders', CAST(total_orders AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'Total Number of Products', CAST(count(DISTINCT product_name) AS DECIMAL(38,2)) FROM dim_product_info
UNION ALL SELECT 'Total Number of Customers', CAST(count(DISTINCT customer_key) AS DECIMAL(38,2)) FROM dim_customer_info
