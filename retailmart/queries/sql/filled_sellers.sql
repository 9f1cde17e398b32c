SELECT * REPLACE (coalesce(seller_city, 'Unknown') AS seller_city)
FROM stg_sellers
WHERE COLUMNS(['seller_id', 'seller_state']) IS NOT NULL
