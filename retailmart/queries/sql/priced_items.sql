SELECT * RENAME (price AS product_price),
    (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS total_price,
    (price::DECIMAL(19, 2) - freight_value)::DECIMAL(19, 2) AS profit_margin
FROM clean_order_items
