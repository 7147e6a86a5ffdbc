WITH c AS (
  SELECT p.category, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL GROUP BY 1),
w AS (SELECT *, CAST(sum(total_sales) OVER () * 100 AS HUGEINT) AS grand_cents,
             CAST(total_sales * 100 AS HUGEINT) AS cents FROM c)
SELECT category,
       CASE WHEN grand_cents IS NULL OR grand_cents = 0 OR cents IS NULL THEN NULL
            ELSE CAST(CAST(sign(cents) * sign(grand_cents) * ((2 * abs(cents) * 10000 + abs(grand_cents)) // (2 * abs(grand_cents))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) || '%'
       END AS percentage_of_sales
FROM w
