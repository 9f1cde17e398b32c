SELECT priced_items.*, delivery_time_days, payment_count
FROM priced_items
LEFT JOIN timed_orders USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_installments)::BIGINT AS payment_count
    FROM clean_order_payments GROUP BY ALL
) USING (order_id)
