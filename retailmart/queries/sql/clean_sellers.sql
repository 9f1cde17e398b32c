SELECT * FROM (SELECT DISTINCT * FROM filled_sellers WHERE seller_zip_code_prefix IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
