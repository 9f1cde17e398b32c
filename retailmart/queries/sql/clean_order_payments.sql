SELECT * REPLACE (
    coalesce(payment_type, 'unknown') AS payment_type,
    coalesce(payment_installments, 1) AS payment_installments,
    coalesce(payment_value, 0) AS payment_value
)
FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) *
    FROM stg_order_payments
    WHERE COLUMNS(['order_id', 'payment_sequential']) IS NOT NULL
    ORDER BY payment_value DESC NULLS LAST,
        payment_type NULLS FIRST, payment_installments NULLS FIRST
)
