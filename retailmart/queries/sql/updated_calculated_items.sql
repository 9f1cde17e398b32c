SELECT order_id, order_item_id
FROM (SELECT * FROM merged_calculated_items EXCEPT SELECT * FROM storable_calculated_items)
SEMI JOIN storable_calculated_items USING (order_id, order_item_id)
