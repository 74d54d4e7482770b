-- The rows of all three facts after a full refresh.
SELECT
    fact_table,
    row_number() OVER (PARTITION BY fact_table ORDER BY src_row) AS fact_key,
    invoice_no, customer_key, product_key, date_key, time_key, country_key,
    quantity, unit_price, total_amount, kind
FROM routed_lines
JOIN build_dim_country USING (country_name)
JOIN build_dim_customer USING (customer_id)
JOIN build_dim_product USING (stock_code)
