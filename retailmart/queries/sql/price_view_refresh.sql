SELECT order_id, order_item_id, product_id, seller_id, price AS product_price, freight_value,
    (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS calculated_total_price,
    (price::DECIMAL(19, 2) - freight_value)::DECIMAL(19, 2) AS calculated_profit_margin,
    merge_action <> 'kept' AS refreshed
FROM merge_order_items
