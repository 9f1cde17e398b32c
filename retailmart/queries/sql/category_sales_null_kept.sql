SELECT product_category_name, sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM sold_items
GROUP BY ALL
ORDER BY total_sales DESC
