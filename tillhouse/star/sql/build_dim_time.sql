SELECT time_key, time_key AS hour, 0 AS minute, time_of_day, count(src_row) AS line_count
FROM day_parts
LEFT JOIN accepted_lines USING (time_key)
GROUP BY time_key, time_of_day
