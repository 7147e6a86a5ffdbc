SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, p.category,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(p.cost * s.quantity) AS DECIMAL(38,2)) AS goods_cost,
       CAST(sum(s.sales_amount - p.cost * s.quantity) AS DECIMAL(38,2)) AS margin
FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
