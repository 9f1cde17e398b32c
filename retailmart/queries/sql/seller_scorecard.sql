SELECT seller_id, seller_state, order_count, total_sales, late_orders,
    coalesce(review_count, 0) AS review_count, avg_review_score,
    rank() OVER (PARTITION BY seller_state ORDER BY total_sales DESC) AS state_sales_rank
FROM (
    SELECT seller_id, seller_state, count(DISTINCT order_id) AS order_count,
        sum(total_price)::DECIMAL(28, 2) AS total_sales,
        count(DISTINCT order_id) FILTER (days_late > 0) AS late_orders
    FROM sold_items GROUP BY ALL
)
LEFT JOIN (
    SELECT seller_id, count(*) AS review_count, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold_items)
    JOIN clean_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
) USING (seller_id)
