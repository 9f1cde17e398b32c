SELECT * FROM batch_products
UNION ALL
SELECT * FROM clean_products ANTI JOIN batch_products USING (product_id)
