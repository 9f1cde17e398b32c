SELECT full_date, count(order_id) AS open_orders,
    count(*) FILTER (order_estimated_delivery_date::DATE < full_date) AS overdue_orders
FROM dim_date
LEFT JOIN (SELECT * FROM timed_orders WHERE order_status <> 'canceled')
    ON purchase_date <= full_date
    AND coalesce(order_delivered_customer_date::DATE, DATE 'infinity') > full_date
GROUP BY ALL
