SELECT
    date_trunc('hour', invoice_ts) AS hour_start,
    country_name,
    count(*) AS line_count,
    sum(if(is_cancelled, 0, total_amount)) AS gross_amount,
    sum(if(is_cancelled, total_amount, 0)) AS returned_amount
FROM routed_lines
WHERE fact_table = 'fact_sales'
GROUP BY hour_start, country_name
