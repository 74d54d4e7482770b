SELECT
    src_row,
    reason,
    CASE reason
        WHEN 'invoice_no' THEN raw.invoice_no
        WHEN 'invoice_date' THEN raw.invoice_date
        WHEN 'quantity' THEN raw.quantity
        WHEN 'unit_price' THEN raw.unit_price
        WHEN 'customer_id' THEN raw.customer_id
        WHEN 'stock_code' THEN raw.stock_code
        WHEN 'country' THEN raw.country
    END AS raw_value
FROM judged_lines
WHERE reason IS NOT NULL
