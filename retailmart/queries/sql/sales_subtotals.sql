SELECT purchase_year, product_category, customer_state, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM (SELECT *, year(purchase_date)::INTEGER AS purchase_year FROM sold_items)
GROUP BY CUBE (purchase_year, product_category, customer_state)
HAVING count(*) > 0
