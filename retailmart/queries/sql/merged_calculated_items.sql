WITH stg_orders AS (SELECT * EXCLUDE (merge_action) FROM merge_orders),
    stg_order_items AS (SELECT * EXCLUDE (merge_action) FROM merge_order_items),
    stg_order_payments AS (SELECT * EXCLUDE (merge_action) FROM merge_order_payments)
SELECT * FROM ({storable_calculated_items})
