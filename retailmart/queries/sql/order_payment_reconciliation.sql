SELECT order_id, billed, paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(28, 2) AS difference,
    CASE
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN paid = billed THEN 'matched'
        WHEN paid > billed THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM (SELECT order_id, sum(total_price)::DECIMAL(28, 2) AS billed FROM priced_items GROUP BY ALL)
FULL JOIN (
    SELECT order_id, sum(payment_value)::DECIMAL(28, 2) AS paid
    FROM clean_order_payments GROUP BY ALL
) USING (order_id)
