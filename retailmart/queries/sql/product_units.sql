SELECT product_id, count(*) AS units FROM clean_order_items GROUP BY ALL
