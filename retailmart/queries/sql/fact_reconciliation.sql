SELECT order_id, order_item_id,
    customer_id IS NULL AS missing_order,
    customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers)
        AS missing_customer,
    product_id NOT IN (SELECT product_id FROM clean_products) AS missing_product,
    seller_id NOT IN (SELECT seller_id FROM clean_sellers) AS missing_seller,
    greatest(abs(total_price), abs(profit_margin)) >= 10000000000000000 AS out_of_range,
    total_price
FROM priced_items
LEFT JOIN clean_orders USING (order_id)
ANTI JOIN sold_items USING (order_id, order_item_id)
