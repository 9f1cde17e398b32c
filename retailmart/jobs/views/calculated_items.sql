-- Every item with its total price, margin, delivery days and installments.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
    price AS product_price, freight_value,
    price + freight_value AS total_price,
    price - freight_value AS profit_margin,
    datediff(order_delivered_customer_date, order_purchase_timestamp) AS delivery_time_days,
    payment_count
FROM base_order_items
LEFT JOIN (
    SELECT *
    FROM base_orders
    FULL JOIN (
        SELECT order_id, sum(payment_installments) AS payment_count
        FROM base_order_payments
        GROUP BY order_id
    ) USING (order_id)
) USING (order_id)
