SELECT * FROM clean_order_items
JOIN clean_products USING (product_id)
JOIN timed_orders USING (order_id)
WHERE delivery_time_days IS NOT NULL
