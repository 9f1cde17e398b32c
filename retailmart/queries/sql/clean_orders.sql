SELECT * FROM (SELECT DISTINCT * FROM filled_orders)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
