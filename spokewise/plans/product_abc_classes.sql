WITH k AS (
  SELECT product_key, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales
  WHERE order_date IS NOT NULL AND product_key IS NOT NULL
  GROUP BY 1),
r AS (
  SELECT product_key, total_sales,
         sum(total_sales) OVER (ORDER BY total_sales DESC, product_key
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales,
         sum(total_sales) OVER () AS grand
  FROM k)
SELECT r.product_key, p.product_name, p.category, r.total_sales,
       CAST(r.cumulative_sales AS DECIMAL(38,2)) AS cumulative_sales,
       CAST(r.cumulative_sales AS DOUBLE) / CAST(r.grand AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(r.cumulative_sales - r.total_sales AS DOUBLE) / CAST(r.grand AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(r.cumulative_sales - r.total_sales AS DOUBLE) / CAST(r.grand AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r LEFT JOIN dim_product_info p ON p.product_key = r.product_key
