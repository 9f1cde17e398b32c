SELECT *, order_purchase_timestamp::DATE AS purchase_date,
    (order_delivered_customer_date::DATE - purchase_date)::INTEGER AS delivery_time_days,
    order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late
FROM clean_orders
