SELECT 'calculated_items_view' AS view_name, count(*) AS row_count,
    count(DISTINCT order_id) AS group_count,
    coalesce(sum(payment_count), 0)::DECIMAL(38, 2) AS measure_sum
FROM calculated_items_view
UNION ALL
SELECT 'customer_sales_analysis', count(*), count(DISTINCT customer_id),
    coalesce(sum(running_total_sales), 0)::DECIMAL(38, 2)
FROM customer_sales_analysis
UNION ALL
SELECT 'category_delivery_analysis', count(*), count(DISTINCT product_category_name),
    coalesce(sum(rolling_avg_10_deliveries), 0)::DECIMAL(38, 2)
FROM category_delivery_analysis
