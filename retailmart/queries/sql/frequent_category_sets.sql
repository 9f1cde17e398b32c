WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM clean_order_items JOIN clean_products USING (product_id)
    WHERE product_category_name IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
grown(order_id, categories, order_count) AS (
    SELECT order_id, [category], count(*) OVER (PARTITION BY category) FROM baskets
    UNION ALL
    SELECT order_id, list_append(categories, category),
        count(*) OVER (PARTITION BY categories, category)
    FROM grown JOIN baskets USING (order_id)
    WHERE category > categories[-1] AND order_count >= greatest(5, (SELECT n FROM total) / 1000)
)
SELECT DISTINCT categories, len(categories)::INTEGER AS set_size, order_count,
    order_count / (SELECT n FROM total) AS support
FROM grown
WHERE len(categories) > 1 AND order_count >= greatest(5, (SELECT n FROM total) / 1000)
