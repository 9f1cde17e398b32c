SELECT * REPLACE (
    try_cast(total_price AS DECIMAL(18, 2)) AS total_price,
    try_cast(profit_margin AS DECIMAL(18, 2)) AS profit_margin
)
FROM calculated_items_view ANTI JOIN check_money_range USING (order_id, order_item_id)
