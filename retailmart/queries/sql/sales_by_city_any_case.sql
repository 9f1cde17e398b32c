SELECT lower(rtrim(customer_state, ' ')) AS state_key, lower(rtrim(customer_city, ' ')) AS city_key,
    count(DISTINCT (customer_state, customer_city)) AS spelling_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM sold_items
GROUP BY ALL
