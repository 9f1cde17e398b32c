SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('dim_customers', (SELECT count(*) FROM clean_customers)),
    ('dim_products', (SELECT count(*) FROM clean_products)),
    ('dim_sellers', (SELECT count(*) FROM clean_sellers)),
    ('fact_order_items', (SELECT count(*) FROM sold_items))
) AS star(table_name, row_count)
