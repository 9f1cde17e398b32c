SELECT *,
    (sum(product_price) OVER bought)::DECIMAL(28, 2) AS running_total_sales,
    (sum(product_price) OVER own)::DECIMAL(28, 2) AS customer_total_sales,
    (sum(product_price) OVER (own ORDER BY order_purchase_timestamp))::DECIMAL(28, 2)
        AS running_total,
    rank() OVER (own ORDER BY product_price DESC) AS price_rank,
    count(*) OVER bought AS purchase_sequence
FROM priced_items JOIN clean_orders USING (order_id)
WINDOW own AS (PARTITION BY customer_id),
    bought AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id, order_item_id)
