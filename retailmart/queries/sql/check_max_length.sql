SELECT table_name, column_name, length_limit,
    count(*) FILTER (units > length_limit) AS too_long_rows, max(units)::INTEGER AS longest
FROM (
    SELECT table_name, column_name,
        length(regexp_replace(cell, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units,
        CASE
            WHEN column_name = 'order_item_id' THEN NULL
            WHEN column_name SIMILAR TO '.*_id|review_comment_title' THEN 255
            WHEN column_name SIMILAR TO '.*_city|product_category_name' THEN 100
            WHEN column_name IN ('order_status', 'payment_type') THEN 50
            WHEN ends_with(column_name, '_zip_code_prefix') THEN 20
            WHEN ends_with(column_name, '_state') THEN 2
        END AS length_limit
    FROM staged_columns
    LEFT JOIN staged_cells USING (table_name, column_name)
)
WHERE length_limit IS NOT NULL
GROUP BY ALL
