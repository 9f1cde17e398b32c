SELECT * EXCLUDE (is_new),
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN count(*) OVER line = 1 THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM (
    SELECT *, false AS is_new FROM clean_order_items
    UNION ALL
    SELECT *, true FROM batch_order_items
)
WINDOW line AS (PARTITION BY order_id, order_item_id)
QUALIFY row_number() OVER (line ORDER BY shipping_limit_date DESC, is_new) = 1
