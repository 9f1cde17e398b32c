SELECT 'sales_by_category' AS report, count(*) AS row_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count_sum,
    coalesce(sum(total_sales), 0)::DECIMAL(28, 2) AS total_sales_sum
FROM sales_by_category
UNION ALL
SELECT 'seller_delivery_performance', count(*), coalesce(sum(order_count), 0)::BIGINT, NULL
FROM seller_delivery_performance
UNION ALL
SELECT 'sales_by_state', count(*), coalesce(sum(order_count), 0)::BIGINT,
    coalesce(sum(total_sales), 0)::DECIMAL(28, 2)
FROM sales_by_state
