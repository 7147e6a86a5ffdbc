WITH base AS (
  SELECT s.product_key, p.product_name, p.category, p.subcategory, p.cost,
         s.order_number, s.customer_key, s.order_date, s.sales_amount, s.quantity
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL),
agg AS (
  SELECT product_key, product_name, category, subcategory, cost,
         CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
         count(DISTINCT order_number) AS total_orders,
         count(DISTINCT customer_key) AS total_customers,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM base GROUP BY 1, 2, 3, 4, 5),
k AS (SELECT *, CAST(date_diff('month', first_order_date, last_order_date) AS INTEGER) AS product_lifespan FROM agg)
SELECT product_key, product_name, category, subcategory, cost,
       CASE WHEN total_sales > 50000 THEN 'High-Performers'
            WHEN total_sales BETWEEN 10000 AND 50000 THEN 'Mid-Performers'
            ELSE 'Low-Performers' END AS performance_segment,
       total_sales, total_orders, total_quantity, last_order_date,
       CAST(date_diff('month', last_order_date, current_date) AS INTEGER) AS recency,
       CAST(CAST(CASE WHEN total_orders <> 0 THEN sign(total_sales) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + total_orders) // (2 * total_orders)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS average_order_value,
       product_lifespan,
       CASE WHEN product_lifespan = 0 THEN CAST(total_sales AS DECIMAL(38,6))
            ELSE CAST(CAST(CASE WHEN product_lifespan <> 0 THEN sign(total_sales) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + product_lifespan) // (2 * product_lifespan)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS average_monthly_revenue,
       CASE WHEN total_sales = 0 THEN CAST(0 AS DECIMAL(38,12))
            ELSE CAST(CAST(sign(total_sales) * ((2 * CAST(total_orders AS HUGEINT) * 100000000000000 + abs(CAST(total_sales * 100 AS HUGEINT))) // (2 * abs(CAST(total_sales * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000000000001 AS DECIMAL(38,12)) END AS average_order_monthly_revenue
FROM k
