SELECT product_id, product_category_name,
    coalesce(COLUMNS(* EXCLUDE (product_id, product_category_name)), 0) AS "\0"
FROM stg_products
WHERE product_id IS NOT NULL
