SELECT
    adj_key,
    adjustment.product_key,
    adjustment_type,
    adjustment.quantity,
    sales_key AS price_sales_key,
    sale.unit_price AS last_price,
    (adjustment.quantity * sale.unit_price::DECIMAL(20, 2))::DECIMAL(38, 2) AS stock_value
FROM stored_adjustments AS adjustment
LEFT JOIN purchase_rows AS sale
    ON sale.product_key = adjustment.product_key
    AND sale.unit_price > 0
    AND (sale.date_key, sale.time_key) <= (adjustment.date_key, adjustment.time_key)
WHERE adjustment.unit_price = 0
QUALIFY row_number() OVER (
    PARTITION BY adj_key ORDER BY sale.date_key DESC, sale.time_key DESC, sales_key DESC
) = 1
