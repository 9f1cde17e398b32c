SELECT table_name, column_name FROM information_schema.columns WHERE starts_with(table_name, 'stg_')
