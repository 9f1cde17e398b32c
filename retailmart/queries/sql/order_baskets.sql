SELECT list(product_id) AS products FROM clean_order_items GROUP BY order_id
