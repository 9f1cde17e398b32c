SELECT * FROM (SELECT DISTINCT * FROM filled_customers WHERE customer_zip_code_prefix IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
