SELECT coalesce(product_category_name, 'Unknown') AS category, list(delivery_time_days) AS all_days
FROM delivered_items
GROUP BY ALL
