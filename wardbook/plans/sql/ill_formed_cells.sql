SELECT table_name, line_id, batch_date, column_name FROM check_types
UNION SELECT table_name, line_id, batch_date, column_name FROM check_not_null
