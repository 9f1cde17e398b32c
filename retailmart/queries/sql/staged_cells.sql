SELECT 'stg_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
