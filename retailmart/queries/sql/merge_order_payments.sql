WITH all_payments AS (SELECT * FROM stg_order_payments UNION ALL SELECT * FROM next_order_payments)
SELECT merged.*,
    CASE
        WHEN earlier.order_id IS NULL THEN 'inserted'
        WHEN earlier = merged THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM (
    WITH stg_order_payments AS (SELECT * FROM all_payments)
    SELECT * FROM ({clean_order_payments})
) merged
LEFT JOIN clean_order_payments earlier
    ON earlier.order_id = merged.order_id AND earlier.payment_sequential = merged.payment_sequential
