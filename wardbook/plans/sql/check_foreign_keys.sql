SELECT table_name, line_id, column_name, batch_date, value
FROM unstored_links
WHERE delivered_on = []
