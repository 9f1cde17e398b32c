SELECT order_id, order_item_id, customer_id, product_id, seller_id, shipping_limit_date,
    product_price, freight_value, try_cast(total_price AS DECIMAL(18, 2)) AS total_price,
    delivery_time_days, try_cast(profit_margin AS DECIMAL(18, 2)) AS profit_margin
FROM sold_items
