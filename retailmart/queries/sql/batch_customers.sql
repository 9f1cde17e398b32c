WITH stg_customers AS (SELECT * FROM next_customers)
SELECT * FROM ({clean_customers})
