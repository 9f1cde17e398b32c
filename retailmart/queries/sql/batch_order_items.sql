WITH stg_order_items AS (SELECT * FROM next_order_items)
SELECT * FROM ({clean_order_items})
