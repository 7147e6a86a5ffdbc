SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, c.country,
       count(*) AS shipped_lines,
       count(CASE WHEN s.shipping_date <= s.due_date THEN 1 END) AS on_time_lines,
       CAST(round(CAST(count(CASE WHEN s.shipping_date <= s.due_date THEN 1 END) AS DECIMAL(38,2))
                  / CAST(count(*) AS DECIMAL(38,2)), 6) AS DECIMAL(38,6)) AS on_time_rate
FROM fact_sales s LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
WHERE s.order_date IS NOT NULL AND s.shipping_date IS NOT NULL
GROUP BY 1, 2
