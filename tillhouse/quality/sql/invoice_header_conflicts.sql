SELECT
    invoice_no,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country_name) AS countries,
    count(DISTINCT date_key) AS days,
    min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts
FROM accepted_lines
GROUP BY invoice_no
HAVING greatest(customers, countries, days) > 1
