SELECT table_name, 'missing:' || column_name AS violation, null_count AS row_count
FROM check_not_null WHERE null_count > 0
UNION ALL
SELECT table_name, 'too_long:' || column_name, too_long_rows
FROM check_max_length WHERE too_long_rows > 0
UNION ALL
SELECT table_name, 'repeated_key', sum(row_count)::BIGINT FROM check_unique_keys GROUP BY ALL
