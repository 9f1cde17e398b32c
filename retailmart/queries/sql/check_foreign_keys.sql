SELECT link, missing_id, count(*) AS child_rows
FROM (
    SELECT 'orders.customer_id', customer_id
    FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items.order_id', order_id
    FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'order_items.product_id', product_id
    FROM clean_order_items ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'order_items.seller_id', seller_id
    FROM clean_order_items ANTI JOIN clean_sellers USING (seller_id)
    UNION ALL
    SELECT 'order_payments.order_id', order_id
    FROM clean_order_payments ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews.order_id', order_id
    FROM clean_order_reviews ANTI JOIN clean_orders USING (order_id)
) AS orphans(link, missing_id)
GROUP BY ALL
