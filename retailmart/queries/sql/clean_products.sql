SELECT * FROM (SELECT DISTINCT * FROM filled_products)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1
