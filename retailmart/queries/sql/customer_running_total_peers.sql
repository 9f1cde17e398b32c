SELECT order_id, order_item_id, customer_id, running_total FROM customer_purchases
