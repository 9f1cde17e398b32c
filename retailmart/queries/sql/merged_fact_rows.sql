WITH stg_orders AS (SELECT * EXCLUDE (merge_action) FROM merge_orders),
    stg_customers AS (SELECT * EXCLUDE (merge_action) FROM merged_customers),
    stg_order_items AS (SELECT * EXCLUDE (merge_action) FROM merge_order_items)
SELECT * FROM ({fact_rows})
