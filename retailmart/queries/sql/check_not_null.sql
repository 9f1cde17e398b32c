SELECT table_name, column_name, count(cells.table_name) AS row_count,
    row_count - count(cell) AS null_count, null_count = 0 AS passed
FROM staged_columns
LEFT JOIN staged_cells AS cells USING (table_name, column_name)
WHERE table_name IN ('stg_customers', 'stg_sellers', 'stg_order_items', 'stg_order_payments')
    OR ends_with(column_name, '_id')
    OR column_name IN ('order_status', 'order_purchase_timestamp', 'order_estimated_delivery_date',
        'review_score', 'review_creation_date')
GROUP BY table_name, column_name
