SELECT s.order_number, s.product_key, s.customer_key, s.order_date, s.sales_amount, s.quantity, s.price,
       concat(c.first_name, ' ', c.last_name) AS customer_name, c.country,
       p.product_name, p.category, p.subcategory, p.cost
FROM fact_sales s
LEFT JOIN dim_customer_info c ON s.customer_key = c.customer_key
LEFT JOIN dim_product_info p ON s.product_key = p.product_key
WHERE s.order_date IS NOT NULL
