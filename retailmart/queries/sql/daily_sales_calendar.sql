SELECT *,
    (sum(total_sales) OVER (ORDER BY full_date ROWS 6 PRECEDING))::DECIMAL(28, 2) AS sales_7_days,
    (sum(total_sales) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DECIMAL(28, 2)
        AS sales_year_to_date
FROM (
    SELECT date_key, full_date, is_weekend, count(DISTINCT order_id) AS order_count,
        coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_sales
    FROM dim_date LEFT JOIN sold_items ON purchase_date = full_date
    GROUP BY ALL
)
