SELECT order_id, product_price, freight_value, total_price FROM fact_rows
