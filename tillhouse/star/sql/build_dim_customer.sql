SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id,
    arg_min(country_name, src_row) AS country_name
FROM accepted_lines
GROUP BY customer_id
