WITH versions(table_name, key_value, copies) AS (
    SELECT 'stg_orders', order_id, n FROM (SELECT *, count(*) AS n FROM stg_orders GROUP BY ALL)
    UNION ALL
    SELECT 'stg_customers', customer_id, n
    FROM (SELECT *, count(*) AS n FROM stg_customers GROUP BY ALL)
    UNION ALL
    SELECT 'stg_products', product_id, n
    FROM (SELECT *, count(*) AS n FROM stg_products GROUP BY ALL)
    UNION ALL
    SELECT 'stg_sellers', seller_id, n FROM (SELECT *, count(*) AS n FROM stg_sellers GROUP BY ALL)
    UNION ALL
    SELECT 'stg_order_items', order_id || '/' || order_item_id, n
    FROM (SELECT *, count(*) AS n FROM stg_order_items GROUP BY ALL)
    UNION ALL
    SELECT 'stg_order_payments', order_id || '/' || payment_sequential, n
    FROM (SELECT *, count(*) AS n FROM stg_order_payments GROUP BY ALL)
    UNION ALL
    SELECT 'stg_order_reviews', review_id, n
    FROM (SELECT *, count(*) AS n FROM stg_order_reviews GROUP BY ALL)
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
