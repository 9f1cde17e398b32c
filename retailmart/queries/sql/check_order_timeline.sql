SELECT order_id, rule, date_diff('day', later::DATE, earlier::DATE)::INTEGER AS days_early
FROM clean_orders, LATERAL (VALUES
    ('approved_before_purchase', order_approved_at, order_purchase_timestamp),
    ('carrier_before_purchase', order_delivered_carrier_date, order_purchase_timestamp),
    ('delivered_before_purchase', order_delivered_customer_date, order_purchase_timestamp),
    ('delivered_before_carrier', order_delivered_customer_date, order_delivered_carrier_date),
    ('estimate_before_purchase', order_estimated_delivery_date, order_purchase_timestamp)
) AS steps(rule, later, earlier)
WHERE later < earlier
