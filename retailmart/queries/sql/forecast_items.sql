SELECT order_id, order_item_id, delivery_time_days AS actual_days
FROM sold_items
WHERE purchase_date >= DATE '2025-01-01'
