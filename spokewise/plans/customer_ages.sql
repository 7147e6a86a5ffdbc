SELECT first_name, last_name, CAST(year(current_date) - year(birthdate) AS INTEGER) AS age
FROM dim_customer_info
