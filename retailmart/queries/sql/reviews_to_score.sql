SELECT review_id, order_id, review_score <= 2 AS is_low
FROM clean_order_reviews JOIN clean_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND review_creation_date >= DATE '2025-01-01'
