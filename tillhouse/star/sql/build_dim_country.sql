SELECT row_number() OVER (ORDER BY min(src_row)) AS country_key, country_name
FROM accepted_lines
GROUP BY country_name
