WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM (SELECT * FROM stg_customers UNION ALL SELECT * FROM next_customers)
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
reached(customer_unique_id, group_id) AS (
    SELECT customer_unique_id, min(customer_id) FROM links GROUP BY ALL
    UNION
    SELECT far.customer_unique_id, group_id
    FROM reached
    JOIN links AS near USING (customer_unique_id)
    JOIN links AS far ON far.customer_id = near.customer_id
),
grouped AS (
    SELECT customer_id, customer_unique_id, min(group_id) AS group_id
    FROM links JOIN reached USING (customer_unique_id) GROUP BY ALL
)
SELECT DISTINCT customer_id, group_id,
    count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS account_count,
    count(DISTINCT customer_unique_id) OVER (PARTITION BY group_id) AS buyer_id_count
FROM grouped
