SELECT * FROM calculated_items_view ORDER BY order_id, order_item_id LIMIT 100
