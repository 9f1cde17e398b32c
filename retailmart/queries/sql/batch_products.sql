WITH stg_products AS (SELECT * FROM next_products)
SELECT * FROM ({clean_products})
