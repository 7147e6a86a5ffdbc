SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT product_key FROM dim_product_info WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       count(*) - count(product_name) AS null_name,
       count(CASE WHEN category = 'NULL' THEN 1 END) AS null_text_category,
       count(*) - count(category) AS null_category,
       count(*) - count(cost) AS null_cost,
       count(CASE WHEN cost = 0 THEN 1 END) AS zero_cost,
       (SELECT count(*) FROM (SELECT lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS n
                              FROM dim_product_info WHERE product_name IS NOT NULL
                              GROUP BY 1 HAVING count(DISTINCT product_key) > 1)) AS shared_names
FROM dim_product_info
