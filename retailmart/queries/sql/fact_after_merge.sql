SELECT merged.*, earlier.order_id IS NULL AS is_new
FROM merged_fact_rows AS merged
LEFT JOIN fact_rows AS earlier USING (order_id, order_item_id)
