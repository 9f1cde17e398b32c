SELECT *, rank() OVER (PARTITION BY product_category ORDER BY total_sales DESC) AS sales_rank
FROM (
    SELECT product_category, product_id, count(*) AS units,
        sum(total_price)::DECIMAL(28, 2) AS total_sales
    FROM sold_items GROUP BY ALL
)
QUALIFY sales_rank <= 10
