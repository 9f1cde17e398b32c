WITH candidates(table_name, id, position, incomplete) AS (
    SELECT 'stg_orders', order_id, 0, false FROM (SELECT DISTINCT * FROM filled_orders)
    UNION ALL
    SELECT 'stg_customers', customer_id, 0, customer_zip_code_prefix IS NULL
    FROM (SELECT DISTINCT * FROM filled_customers)
    UNION ALL
    SELECT 'stg_products', product_id, 0, false FROM (SELECT DISTINCT * FROM filled_products)
    UNION ALL
    SELECT 'stg_sellers', seller_id, 0, seller_zip_code_prefix IS NULL
    FROM (SELECT DISTINCT * FROM filled_sellers)
    UNION ALL
    SELECT DISTINCT 'stg_order_items', order_id, order_item_id, order_item_id IS NULL
    FROM stg_order_items
    WHERE order_id || product_id || seller_id || shipping_limit_date IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'stg_order_payments', order_id, payment_sequential, payment_sequential IS NULL
    FROM stg_order_payments WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'stg_order_reviews', review_id, 0, false FROM clean_order_reviews
),
per_key AS (
    SELECT table_name, count(*) AS versions, count(*) FILTER (incomplete) AS incomplete
    FROM candidates GROUP BY table_name, id, position
)
SELECT table_name,
    coalesce(sum(versions), 0)::BIGINT AS candidate_rows,
    coalesce(sum(incomplete), 0)::BIGINT AS null_rows,
    count(*) FILTER (versions > 1) AS broken_keys,
    null_rows + broken_keys = 0 AS accepted,
    if(accepted, candidate_rows, 0) AS written_rows
FROM unnest([
    'stg_orders', 'stg_customers', 'stg_products', 'stg_sellers',
    'stg_order_items', 'stg_order_payments', 'stg_order_reviews'
]) AS judged(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
