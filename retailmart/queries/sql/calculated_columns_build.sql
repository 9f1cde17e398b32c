SELECT * FROM (VALUES
    ('View Approach', (SELECT count(*) FROM calculated_items_view)),
    ('New Table Approach', (SELECT count(*) FROM storable_calculated_items)),
    ('Existing Table with Calc Columns', (SELECT count(*) FROM calculated_items_in_place)),
    ('Indexed View Approach', (SELECT count(*) FROM price_view_materialized))
) AS forms(method, record_count)
