SELECT *,
    first(active_buyers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_buyers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
        count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count
    FROM (
        SELECT customer_unique_id, date_trunc('month', purchase_date)::DATE AS purchase_month,
            min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
        FROM timed_orders JOIN clean_customers USING (customer_id)
    )
    GROUP BY ALL
)
