WITH parents(column_name, id) AS (
    SELECT 'order_id', order_id FROM clean_orders
    UNION ALL
    SELECT 'customer_id', customer_id FROM clean_customers
    UNION ALL
    SELECT 'product_id', product_id FROM clean_products
    UNION ALL
    SELECT 'seller_id', seller_id FROM clean_sellers
)
SELECT link, missing_id, child_rows, min(id) AS likely_id, count(*) AS candidate_count
FROM check_foreign_keys
JOIN parents ON split_part(link, '.', 2) = column_name
    AND lower(rtrim(missing_id, ' ')) = lower(rtrim(id, ' '))
GROUP BY ALL
