SELECT view_name, 'before' AS phase, * EXCLUDE (view_name) FROM ({view_totals})
UNION ALL
SELECT view_name, 'after', * EXCLUDE (view_name)
FROM (
    WITH stg_orders AS (SELECT * EXCLUDE (merge_action) FROM merge_orders),
        stg_customers AS (SELECT * EXCLUDE (merge_action) FROM merged_customers),
        stg_products AS (SELECT * FROM merged_products),
        stg_order_items AS (SELECT * EXCLUDE (merge_action) FROM merge_order_items),
        stg_order_payments AS (SELECT * EXCLUDE (merge_action) FROM merge_order_payments)
    SELECT * FROM ({view_totals})
)
