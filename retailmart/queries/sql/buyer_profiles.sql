SELECT customer_unique_id,
    (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
    count(DISTINCT order_id) AS order_count, sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM sold_items
GROUP BY customer_unique_id
