WITH changed AS (SELECT * FROM batch_orders EXCEPT SELECT * FROM clean_orders)
SELECT *, if(order_id IN (SELECT order_id FROM clean_orders), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'kept' FROM clean_orders ANTI JOIN changed USING (order_id)
