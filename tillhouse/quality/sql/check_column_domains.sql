SELECT
    'staged_sales' AS table_name,
    unnest(['invoice_no', 'quantity', 'unit_price', 'total_amount']) AS column_name,
    unnest([count(invoice_no), count(quantity), count(unit_price), count(total_amount)])
        AS values_checked,
    unnest([
        count(*) FILTER (length(invoice_no) > 50),
        count(*) FILTER (quantity NOT BETWEEN -2147483648 AND 2147483647),
        count(*) FILTER (abs(unit_price) >= 99999999.995),
        count(*) FILTER (abs(total_amount) >= 9999999999.995)
    ]) AS violations
FROM staged_sales
UNION ALL
SELECT
    'staged_products',
    unnest(['stock_code', 'description']),
    unnest([count(stock_code), count(description)]),
    unnest([count(*) FILTER (length(stock_code) > 50), count(*) FILTER (length(description) > 255)])
FROM staged_products
