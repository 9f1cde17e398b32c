SELECT * REPLACE (coalesce(customer_city, 'Unknown') AS customer_city)
FROM stg_customers
WHERE COLUMNS(['customer_id', 'customer_unique_id', 'customer_state']) IS NOT NULL
