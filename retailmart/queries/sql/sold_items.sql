SELECT *, coalesce(product_category_name, 'Unknown') AS product_category
FROM priced_items
JOIN timed_orders USING (order_id)
JOIN clean_customers USING (customer_id)
JOIN clean_products USING (product_id)
JOIN clean_sellers USING (seller_id)
ANTI JOIN check_money_range USING (order_id, order_item_id)
