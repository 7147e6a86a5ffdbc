SELECT count(*) AS total_rows,
       count(*) - count(customer_key) AS null_key,
       (SELECT count(*) FROM (SELECT customer_key FROM dim_customer_info WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer_info)) AS repeated_rows,
       count(*) - count(last_name) AS null_last_name,
       count(CASE WHEN first_name <> regexp_replace(first_name, '^\s+|\s+$', '', 'g') THEN 1 END) AS padded_first_name,
       count(CASE WHEN birthdate > current_date THEN 1 END) AS future_birthdate,
       count(CASE WHEN gender IS NULL OR gender = 'n/a' THEN 1 END) AS unknown_gender,
       count(*) - count(create_date) AS null_create_date
FROM dim_customer_info
