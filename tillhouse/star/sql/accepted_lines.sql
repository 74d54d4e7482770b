-- The cleaned lines, with the facts that each reaches.
SELECT
    * EXCLUDE (raw, reason),
    strftime(invoice_ts, '%Y%m%d')::BIGINT AS date_key,
    hour(invoice_ts)::INT AS time_key,
    starts_with(invoice_no, 'C') AS is_cancelled,
    coalesce(unit_price > 0 AND NOT is_service, false) AS is_sale,
    coalesce(unit_price = 0 OR stock_code = 'B', false) AS is_adjustment
FROM judged_lines
WHERE reason IS NULL
