SELECT 'customer_running_sales_top' AS output_name, count(*) AS row_count,
    count(DISTINCT customer_id) AS group_count
FROM customer_running_sales_top
UNION ALL
SELECT 'customer_sales_analysis', count(*), count(DISTINCT customer_id)
FROM customer_sales_analysis
UNION ALL
SELECT 'category_delivery_top', count(*), count(DISTINCT product_category_name)
FROM category_delivery_top
UNION ALL
SELECT 'category_delivery_analysis', count(*), count(DISTINCT product_category_name)
FROM category_delivery_analysis
