SELECT customer_state, count(*) AS item_count, sum(total_price) AS total_sales,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM sold_items
GROUP BY ALL
