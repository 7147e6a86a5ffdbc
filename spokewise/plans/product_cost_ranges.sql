SELECT CASE WHEN cost < 100 THEN 'Below 100'
            WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_range,
       count(*) AS total_products
FROM (SELECT DISTINCT product_number, product_name, cost FROM dim_product_info)
GROUP BY 1
