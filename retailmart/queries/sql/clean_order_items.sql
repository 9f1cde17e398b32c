SELECT * REPLACE (coalesce(price, 0) AS price, coalesce(freight_value, 0) AS freight_value)
FROM (
    SELECT DISTINCT ON (order_id, order_item_id) *
    FROM stg_order_items
    WHERE COLUMNS(* EXCLUDE (price, freight_value)) IS NOT NULL
    ORDER BY shipping_limit_date DESC, product_id, seller_id,
        price NULLS FIRST, freight_value NULLS FIRST
)
