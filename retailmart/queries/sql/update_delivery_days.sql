SELECT order_id, order_item_id, delivery_time_days AS previous_days,
    coalesce(
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE, delivery_time_days
    )::INTEGER AS calc_delivery_time_days
FROM calculated_items_view LEFT JOIN batch_orders USING (order_id)
