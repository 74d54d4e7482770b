SELECT
    country_name, year, month,
    count(*) AS line_count,
    count(*) FILTER (is_cancelled) AS cancelled_lines,
    sum(total_amount) AS net_amount
FROM build_fact_sales
JOIN build_dim_country USING (country_key)
JOIN build_dim_date USING (date_key)
GROUP BY country_name, year, month
