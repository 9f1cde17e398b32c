SELECT * REPLACE (
    coalesce(order_status, 'unknown') AS order_status,
    nullif(order_approved_at, TIMESTAMP '1900-01-01') AS order_approved_at,
    nullif(order_delivered_carrier_date, TIMESTAMP '1900-01-01') AS order_delivered_carrier_date,
    nullif(order_delivered_customer_date, TIMESTAMP '1900-01-01') AS order_delivered_customer_date
)
FROM stg_orders
WHERE COLUMNS([
    'order_id', 'customer_id', 'order_purchase_timestamp', 'order_estimated_delivery_date'
]) IS NOT NULL
