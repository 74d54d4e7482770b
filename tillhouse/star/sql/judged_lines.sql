-- Every line with its cleaned fields, and the first reason to reject it, if any.
WITH typed AS (
    SELECT
        line.*,
        invoice_ts,
        coalesce(stock_code, 'nan') AS code,
        code IN ('POST', 'DOT', 'C2', 'D', 'S', 'M', 'm', 'BANK CHARGES', 'AMAZONFEE', 'CRUK')
            AS is_service,
        CASE WHEN regexp_full_match(quantity, '[+-]?(\d+(\.0*)?|\.0+)')
            THEN TRY_CAST(quantity AS DECIMAL(14, 0)) END AS units,
        CASE WHEN regexp_full_match(unit_price, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(unit_price AS DECIMAL(19, 4)) END AS price,
        CASE WHEN regexp_full_match(customer_id, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(split_part(customer_id, '.', 1) || '.0' AS DECIMAL(14, 0)) END AS buyer
    FROM stripped_lines AS line
    JOIN parse_invoice_timestamps USING (src_row)
)
SELECT
    src_row,
    raw,
    raw.invoice_no AS invoice_no,
    code AS stock_code,
    coalesce(upper(replace(description, 'ß', 'ss')), 'UNKNOWN') AS description,
    TRY_CAST(units AS INT) AS quantity,
    invoice_ts,
    TRY_CAST(price AS DECIMAL(18, 4)) AS unit_price,
    coalesce(buyer::BIGINT, -1)::VARCHAR AS customer_id,
    coalesce(country, 'nan') AS country_name,
    TRY_CAST(units * price AS DECIMAL(18, 4)) AS total_amount,
    is_service,
    CASE
        WHEN lacks_invoice_no OR length(raw.invoice_no) > 50 THEN 'invoice_no'
        WHEN invoice_ts IS NULL THEN 'invoice_date'
        WHEN units IS NULL OR abs(units) > 2147483647 THEN 'quantity'
        WHEN price IS NULL AND (typed.unit_price IS NOT NULL OR is_service OR code = 'B')
            OR abs(round(price, 2)) >= 100000000 THEN 'unit_price'
        WHEN abs(round(units * price, 2)) >= 10000000000 THEN 'total_amount'
        WHEN buyer IS NULL AND typed.customer_id IS NOT NULL THEN 'customer_id'
        WHEN length(code) > 50 THEN 'stock_code'
        WHEN length(country) > 100 THEN 'country'
    END AS reason
FROM typed
