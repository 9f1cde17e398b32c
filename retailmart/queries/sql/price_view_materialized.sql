SELECT * EXCLUDE (shipping_limit_date)
    RENAME (total_price AS calculated_total_price, profit_margin AS calculated_profit_margin)
FROM priced_items
