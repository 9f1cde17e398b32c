WITH delivered_lines AS (SELECT * FROM stg_order_items)
SELECT * FROM (
    WITH stg_orders AS (
        SELECT * EXCLUDE (order_id, customer_id, order_status),
            lower(rtrim(COLUMNS(['order_id', 'customer_id', 'order_status']), ' ')) AS "\0"
        FROM filled_orders
    ),
    stg_order_items AS (
        SELECT * EXCLUDE (order_id, product_id, seller_id),
            lower(rtrim(COLUMNS(['order_id', 'product_id', 'seller_id']), ' ')) AS "\0"
        FROM delivered_lines
    ),
    stg_products AS (
        SELECT * REPLACE (
            lower(rtrim(product_id, ' ')) AS product_id,
            lower(rtrim(product_category_name, ' ')) AS product_category_name
        )
        FROM filled_products
    ),
    stg_customers AS (SELECT lower(rtrim(COLUMNS(*), ' ')) AS "\0" FROM filled_customers),
    stg_sellers AS (SELECT lower(rtrim(COLUMNS(*), ' ')) AS "\0" FROM filled_sellers)
    SELECT * FROM ({sold_items})
)
