WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, src_row) AS line_no,
        row_number() OVER (PARTITION BY customer_id, country_name ORDER BY invoice_ts, src_row)
            AS line_no_in_country
    FROM accepted_lines
    WHERE customer_id <> '-1' AND country_name NOT IN ('nan', '')
)
SELECT
    customer_id,
    row_number() OVER in_time AS version_no,
    country_name,
    min(invoice_ts) AS valid_from,
    lead(min(invoice_ts)) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS line_count
FROM islands
GROUP BY customer_id, country_name, line_no - line_no_in_country
WINDOW in_time AS (PARTITION BY customer_id ORDER BY min(line_no))
