WITH all_payments AS (SELECT * FROM stg_order_payments UNION ALL SELECT * FROM next_order_payments)
SELECT order_id, order_item_id, payment_count AS previous_count, calc_payment_count
FROM calculated_items_view
LEFT JOIN (
    WITH stg_order_payments AS (SELECT * FROM all_payments)
    SELECT order_id, sum(payment_installments)::BIGINT AS calc_payment_count
    FROM ({clean_order_payments}) GROUP BY ALL
) USING (order_id)
