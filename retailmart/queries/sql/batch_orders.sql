WITH stg_orders AS (SELECT * FROM next_orders)
SELECT * FROM ({clean_orders})
