SELECT table_name, column_name, count(*) AS rows_checked, count(*) - count(value) AS violations
FROM candidate_cells
WHERE (table_name, column_name) <> ('dim_customer', 'country_name')
GROUP BY table_name, column_name
