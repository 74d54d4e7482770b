SELECT
    min(src_row) AS first_src_row,
    max(src_row) AS last_src_row,
    invoice_no,
    stock_code,
    count(*) AS copies,
    sum(total_amount) - min(total_amount) AS excess_amount
FROM accepted_lines
GROUP BY
    invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country_name
HAVING copies > 1
