SELECT table_name, staged AS staged_rows, staged - undropped AS dropped_rows,
    quarantined AS quarantined_rows, undropped - quarantined - kept AS duplicate_rows,
    kept AS base_rows
FROM (VALUES
    ('stg_orders',
        (SELECT count(*) FROM stg_orders),
        (SELECT count(*) FROM filled_orders),
        (SELECT count(*) FROM filled_orders ANTI JOIN clean_orders USING (order_id)),
        (SELECT count(*) FROM clean_orders)),
    ('stg_customers',
        (SELECT count(*) FROM stg_customers),
        (SELECT count(*) FROM filled_customers),
        (SELECT count(*) FROM filled_customers WHERE customer_zip_code_prefix IS NULL
            OR customer_id NOT IN (SELECT customer_id FROM clean_customers)),
        (SELECT count(*) FROM clean_customers)),
    ('stg_products',
        (SELECT count(*) FROM stg_products),
        (SELECT count(*) FROM filled_products),
        (SELECT count(*) FROM filled_products ANTI JOIN clean_products USING (product_id)),
        (SELECT count(*) FROM clean_products)),
    ('stg_sellers',
        (SELECT count(*) FROM stg_sellers),
        (SELECT count(*) FROM filled_sellers),
        (SELECT count(*) FROM filled_sellers WHERE seller_zip_code_prefix IS NULL
            OR seller_id NOT IN (SELECT seller_id FROM clean_sellers)),
        (SELECT count(*) FROM clean_sellers)),
    ('stg_order_items',
        (SELECT count(*) FROM stg_order_items),
        (SELECT count(order_id || product_id || seller_id || shipping_limit_date)
            FROM stg_order_items),
        (SELECT count(order_id || product_id || seller_id || shipping_limit_date)
            FROM stg_order_items WHERE order_item_id IS NULL),
        (SELECT count(*) FROM clean_order_items)),
    ('stg_order_payments',
        (SELECT count(*) FROM stg_order_payments),
        (SELECT count(order_id) FROM stg_order_payments),
        (SELECT count(order_id) FROM stg_order_payments WHERE payment_sequential IS NULL),
        (SELECT count(*) FROM clean_order_payments)),
    ('stg_order_reviews',
        (SELECT count(*) FROM stg_order_reviews),
        (SELECT count(review_id || order_id || review_creation_date) FROM stg_order_reviews),
        0,
        (SELECT count(*) FROM clean_order_reviews))
) AS counts(table_name, staged, undropped, quarantined, kept)
