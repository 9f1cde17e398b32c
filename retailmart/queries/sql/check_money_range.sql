SELECT order_id, order_item_id, price, freight_value,
    (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS total_price,
    (price::DECIMAL(19, 2) - freight_value)::DECIMAL(19, 2) AS profit_margin
FROM clean_order_items
WHERE greatest(abs(total_price), abs(profit_margin)) >= 10000000000000000
