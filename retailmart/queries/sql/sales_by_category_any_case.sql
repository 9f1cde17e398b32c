SELECT lower(product_category) AS product_category,
    count(DISTINCT order_id) AS order_count, count(*) AS product_count,
    sum(product_price)::DECIMAL(28, 2) AS product_sales,
    sum(freight_value)::DECIMAL(28, 2) AS shipping_revenue,
    sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM sold_items_any_case
GROUP BY ALL
ORDER BY total_sales DESC
