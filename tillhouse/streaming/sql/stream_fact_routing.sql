SELECT
    fact_table, src_row, invoice_no, stock_code, invoice_ts, quantity, unit_price, total_amount,
    kind
FROM routed_lines
