SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_name ASC NULLS FIRST) AS INTEGER) AS ranking,
       product_name, total_sales
FROM (SELECT p.product_name, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
      FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key
      GROUP BY p.product_name)
QUALIFY ranking <= 5
