SELECT * FROM stg_order_items UNION ALL SELECT * FROM next_order_items
