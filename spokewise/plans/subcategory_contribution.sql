WITH g AS (
  SELECT p.category, p.subcategory, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales
  FROM fact_sales s LEFT JOIN dim_product_info p ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(total_sales) OVER (PARTITION BY category) AS cat_total, sum(total_sales) OVER () AS all_total FROM g)
SELECT category, subcategory, total_sales,
       CASE WHEN cat_total IS NOT NULL AND cat_total <> 0 THEN CAST(CAST(sign(total_sales) * sign(cat_total) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 1000000 + abs(CAST(cat_total * 100 AS HUGEINT))) // (2 * abs(CAST(cat_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS share_of_category,
       CASE WHEN all_total IS NOT NULL AND all_total <> 0 THEN CAST(CAST(sign(total_sales) * sign(all_total) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 1000000 + abs(CAST(all_total * 100 AS HUGEINT))) // (2 * abs(CAST(all_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS share_of_all
FROM w
