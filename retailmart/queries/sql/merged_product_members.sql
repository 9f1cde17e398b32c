SELECT merged.*,
    CASE
        WHEN earlier.product_id IS NULL THEN 'inserted'
        WHEN earlier IS NOT DISTINCT FROM merged THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM (WITH stg_products AS (SELECT * FROM merged_products) SELECT * FROM ({product_members})) merged
LEFT JOIN product_members earlier ON earlier.product_id = merged.product_id
