SELECT
    src_row, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id,
    country_name, total_amount
FROM accepted_lines
