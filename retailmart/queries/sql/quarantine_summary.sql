WITH quarantined(table_name, quarantine_reason, id) AS (
    SELECT 'orders', 'conflicting_versions', order_id
    FROM filled_orders ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'products', 'conflicting_versions', product_id
    FROM filled_products ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'customers', 'conflicting_versions', customer_id
    FROM filled_customers ANTI JOIN clean_customers USING (customer_id)
    WHERE customer_zip_code_prefix IS NOT NULL
    UNION ALL
    SELECT 'customers', 'missing_customer_zip_code_prefix', customer_id
    FROM filled_customers WHERE customer_zip_code_prefix IS NULL
    UNION ALL
    SELECT 'sellers', 'conflicting_versions', seller_id
    FROM filled_sellers ANTI JOIN clean_sellers USING (seller_id)
    WHERE seller_zip_code_prefix IS NOT NULL
    UNION ALL
    SELECT 'sellers', 'missing_seller_zip_code_prefix', seller_id
    FROM filled_sellers WHERE seller_zip_code_prefix IS NULL
    UNION ALL
    SELECT 'order_items', 'missing_order_item_id', order_id
    FROM stg_order_items
    WHERE order_item_id IS NULL
        AND order_id || product_id || seller_id || shipping_limit_date IS NOT NULL
    UNION ALL
    SELECT 'order_payments', 'missing_payment_sequential', order_id
    FROM stg_order_payments WHERE payment_sequential IS NULL AND order_id IS NOT NULL
)
SELECT table_name, quarantine_reason, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM quarantined
GROUP BY ALL
