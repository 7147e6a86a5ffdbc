SELECT CASE WHEN p.cost < 100 THEN 'Below 100' WHEN p.cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN p.cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales, CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(p.cost * s.quantity) AS DECIMAL(38,2)) AS total_cost
FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL
GROUP BY 1
