SELECT * RENAME (
    product_price AS price,
    total_price AS calc_total_price,
    profit_margin AS calc_profit_margin,
    delivery_time_days AS calc_delivery_time_days,
    payment_count AS calc_payment_count
)
FROM calculated_items_view
