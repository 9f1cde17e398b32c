WITH placed AS (
    SELECT date_trunc('month', purchase_date)::DATE AS own_month, customer_unique_id AS buyer
    FROM timed_orders JOIN clean_customers USING (customer_id)
)
SELECT purchase_month, count(*) FILTER (own_month = purchase_month) AS order_count,
    count(DISTINCT buyer) FILTER (own_month = purchase_month) AS buyers,
    count(DISTINCT buyer) AS buyers_12_months
FROM (SELECT DISTINCT own_month AS purchase_month FROM placed)
JOIN placed ON date_diff('month', own_month, purchase_month) BETWEEN 0 AND 11
GROUP BY ALL
