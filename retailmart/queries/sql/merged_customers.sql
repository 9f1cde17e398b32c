WITH changed AS (SELECT * FROM batch_customers EXCEPT SELECT * FROM clean_customers)
SELECT *, if(customer_id IN (SELECT customer_id FROM clean_customers), 'updated', 'inserted')
    AS merge_action
FROM changed
UNION ALL
SELECT *, 'kept' FROM clean_customers ANTI JOIN changed USING (customer_id)
